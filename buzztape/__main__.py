import sys

from buzztape.cli import main

sys.exit(main())
