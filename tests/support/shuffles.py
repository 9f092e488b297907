"""Helpers for reading shuffle metrics from a query's executed plan."""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


def collect_shuffles(df: DataFrame) -> list[JavaObject]:
    """Execute the query and return its shuffle exchanges, upstream first."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return list(_iter_exchanges(execution.executedPlan()))


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Return the number of rows written by each shuffle."""
    return [
        exchange.metrics().apply("shuffleRecordsWritten").value()
        for exchange in collect_shuffles(df)
    ]


def get_shuffle_bytes(df: DataFrame) -> list[int]:
    """Return the uncompressed size of each shuffle in bytes."""
    return [
        exchange.metrics().apply("dataSize").value()
        for exchange in collect_shuffles(df)
    ]


def _iter_exchanges(node: JavaObject) -> Iterator[JavaObject]:
    name, children = node.nodeName(), node.children()
    if name == "AdaptiveSparkPlan":
        yield from _iter_exchanges(node.executedPlan())
    elif name.endswith("QueryStage"):
        yield from _iter_exchanges(node.plan())
    for index in range(children.size()):
        yield from _iter_exchanges(children.apply(index))
    if name == "Exchange":
        yield node
