"""Fault injection helpers that simulate an outage after a write completes but before it is published."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from itertools import count
from unittest.mock import patch

import pytest

from buzztape.sources import folders


class SimulatedOutage(OSError):
    """Raised instead of publishing a write to simulate an outage."""


def _fail_on_write(write_number: int):
    publish, write_counter = folders.publish, count(1)

    def publish_or_fail(*args) -> None:
        if next(write_counter) == write_number:
            raise SimulatedOutage("power cut")
        publish(*args)

    return patch.object(folders, "publish", publish_or_fail)


@contextmanager
def stopped_at(write_number: int) -> Iterator[None]:
    """Inject a failure at the given write (1-based) and assert that the enclosed job raises it."""
    with _fail_on_write(write_number), pytest.raises(Exception, match="power cut"):
        yield


def stop_after_every_write(job: Callable[[], object]) -> int:
    """Retry a job until it completes, allowing one successful write per attempt. Return the number of attempts."""
    for attempt in range(1, 30):
        with _fail_on_write(2), suppress(SimulatedOutage):
            job()
            return attempt
    pytest.fail("the job never finished")
