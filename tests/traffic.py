"""Test helper for counting the rows that a job shuffles or broadcasts."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from stopwise.scratch import materialize


class ExchangeMetrics:
    """Record shuffle and broadcast row counts for every materialized or written DataFrame."""

    def __init__(self, spark: SparkSession, monkeypatch: pytest.MonkeyPatch):
        self.reset()
        dataframe_cls = type(spark.range(0))
        original_checkpoint = dataframe_cls.checkpoint

        def checkpoint_with_metrics(df: DataFrame) -> DataFrame:
            checkpointed_df = original_checkpoint(df)
            self._add(df._jdf.queryExecution().executedPlan())
            return checkpointed_df

        write_property = property(lambda df: DataFrameWriter(materialize(df)))
        monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_with_metrics)
        monkeypatch.setattr(dataframe_cls, "write", write_property)

    def reset(self) -> None:
        self.shuffles: list[int] = []
        self.broadcasts: list[int] = []

    def _add(self, plan) -> None:
        node_name = plan.nodeName()
        if node_name == "Exchange":
            self.shuffles.append(plan.metrics().apply("shuffleRecordsWritten").value())
        elif node_name == "BroadcastExchange":
            self.broadcasts.append(plan.metrics().apply("numOutputRows").value())
        elif node_name == "AdaptiveSparkPlan":
            self._add(plan.executedPlan())
        elif node_name.endswith("QueryStage"):
            self._add(plan.plan())
        children = plan.children()
        for index in range(children.size()):
            self._add(children.apply(index))
