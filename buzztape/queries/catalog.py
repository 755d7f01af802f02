"""Registry of all query functions, keyed by name."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from buzztape.queries import (
    attention,
    audits,
    builds,
    dashboard,
    live,
    loading,
    models,
    predictions,
    steps,
    studies,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (
        models,
        loading,
        builds,
        audits,
        dashboard,
        attention,
        studies,
        live,
        predictions,
        steps,
    )
    for name, member in vars(module).items()
    if isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
