"""Additive models over categorical features, fitted and applied with aggregations and joins.

A row's score is the sum of one effect per factor, such as its route or its hour. Effects are stored
as tables rather than coefficient vectors, so high-cardinality factors such as stops are supported.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from stopwise.operators.keyed import skew_safe_lookup
from stopwise.scratch import materialize

Factor = Sequence[str]


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept (`base`) and one table of effects per factor, keyed by `level`.

    A level is a struct of the factor's columns, so null is treated as a regular category.
    """

    base: float = 0.0
    effects: tuple[tuple[Factor, DataFrame], ...] = ()

    def score(self, df: DataFrame) -> DataFrame:
        """Add the `score` column. Levels not seen during training contribute zero."""
        df = df.withColumn("score", lit(self.base))
        for factor, effects_df in self.effects:
            df = (
                skew_safe_lookup(
                    df.withColumn("level", struct(*factor)), effects_df, ["level"]
                )
                .withColumn("score", expr("score + coalesce(effect, 0)"))
                .drop("level", "effect")
            )
        return df

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        factors: Sequence[Factor],
        pull: Column,
        weight: Column,
        prior: float,
    ) -> AdditiveModel:
        """Fit the factors sequentially by boosting, from the most general to the most specific.

        Each factor takes one Newton step from the current scores: `pull` is the negative gradient
        of the loss with respect to `score`, and `weight` is its Hessian. `prior` is an L2 penalty,
        which shrinks levels with few examples toward the prediction of the more general factors.
        """
        newton_step = (F.sum(pull) / (F.sum(weight) + prior)).alias("effect")
        model = cls(cls().score(training_df).agg(newton_step).first()["effect"] or 0.0)
        for factor in factors:
            effects_df = (
                model.score(training_df)
                .groupBy(struct(*factor).alias("level"))
                .agg(newton_step)
            )
            model = cls(model.base, (*model.effects, (factor, materialize(effects_df))))
        return model
