"""Helpers for measuring a job's shuffle volume from its physical plan metrics."""

from collections import Counter
from types import ModuleType

import pytest
from pyspark.sql import DataFrame


def measure_shuffle(df: DataFrame) -> Counter:
    """Collect ``df`` and return the shuffle ``rows`` and ``bytes`` written, excluding shuffles that populate caches."""

    def sum_shuffle_metrics(node) -> Counter:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_metrics(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_metrics(node.plan())
        node_metrics = Counter()
        children = node.children()
        if node_type == "ShuffleExchangeExec":
            node_metrics["rows"] = node.metrics().apply("shuffleRecordsWritten").value()
            node_metrics["bytes"] = node.metrics().apply("shuffleBytesWritten").value()
        return sum(
            (
                sum_shuffle_metrics(children.apply(index))
                for index in range(children.size())
            ),
            node_metrics,
        )

    df.collect()
    return sum_shuffle_metrics(df._jdf.queryExecution().executedPlan())


def track_shuffle_metrics(
    monkeypatch: pytest.MonkeyPatch, module: ModuleType, func_name: str
) -> Counter:
    """Patch ``func_name`` in ``module`` and return running ``measure_shuffle`` totals for its input DataFrames."""
    totals = Counter()
    original = getattr(module, func_name)

    def wrapper(df: DataFrame, *args: str) -> DataFrame:
        totals.update(measure_shuffle(df.select("*")))
        return original(df, *args)

    monkeypatch.setattr(module, func_name, wrapper)
    return totals
