"""Projection helper that avoids re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(**columns: Column) -> Column:
    """Project the named expressions so that each is evaluated once per row.

    Catalyst pushes a filter below a plain projection by inlining the expressions it references, which
    would parse every value twice. Filters on a generator's output are not pushed down.
    """
    return F.inline(
        F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
    )
