"""Write a forecast together with its evaluation metrics."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from stopwise.store import Store

_LOG = logging.getLogger(__name__)


def write_forecast(
    store: Store,
    name: str,
    forecast: DataFrame,
    evaluate: Callable[[DataFrame], Mapping[str, float | None]],
) -> Mapping[str, float | None]:
    """Write the forecast to `name`, save its metrics as one row in `<name>_scores` and log them."""
    with store.change() as change:
        change.replace(name, forecast)
        scores = evaluate(change[name])
        columns = (
            lit(value).cast("double").alias(metric) for metric, value in scores.items()
        )
        change.replace(f"{name}_scores", store.spark.range(0, 1, 1, 1).select(*columns))
    _LOG.info("%s: %s", name, scores)
    return scores
