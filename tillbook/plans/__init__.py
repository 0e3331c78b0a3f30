"""Named queries over a data directory of Parquet tables.

Each public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame. Any
writes go to a scratch directory, so a query is a dry run that never modifies its input.

A ``<QUERY>_SQL`` constant holds the equivalent DuckDB SQL, over views named after the tables.
It is the simple, non-scalable reference implementation that tests compare the query against.
"""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans import (
    cleaning,
    customers,
    landing,
    loading,
    marts,
    masters,
    products,
    profiling,
    quality,
    sales,
    streams,
    upkeep,
)

_TOPICS = (
    landing,
    masters,
    profiling,
    quality,
    cleaning,
    loading,
    upkeep,
    marts,
    sales,
    products,
    customers,
    streams,
)


class NamedQuery(NamedTuple):
    """A query function and its reference SQL, if the result can be expressed in SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


def named_queries() -> dict[str, NamedQuery]:
    """Return all queries, keyed by name."""
    return {
        name: NamedQuery(member, getattr(module, f"{name.upper()}_SQL", None))
        for module in _TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
