"""A logistic model over categorical features, fitted with one aggregation per feature.

The model is a table of `feature`, `value` and `effect` on the log-odds, so it supports any
cardinality, is saved like any other table, and scores batches and streams through joins. Features
are fitted stagewise, each to the residuals of the previous ones. Empirical Bayes shrinkage pulls
the effect towards zero for rare values and for features whose variation is explained by chance.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    zeroifnull,
)

from tidemark.workspace import materialize

_INTERCEPT = "(intercept)"

# Bounds on the estimated variance of a feature's effects; they keep every effect finite.
_LEAST_VARIANCE, _GREATEST_VARIANCE = 1e-6, 2.0

# Clamping log-odds to this magnitude keeps probabilities from rounding to 0 or 1 as doubles.
_MAX_LOG_ODDS = 30.0


def fit_odds_model(
    training_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Fit the model to rows with a boolean `label_col`. Null is treated as its own category."""
    counts = materialize(
        training_df.groupBy(*feature_cols).agg(
            count("*").alias("n"), count_if(label_col).alias("hits")
        )
    )
    n, positives = counts.agg(zeroifnull(F.sum("n")), zeroifnull(F.sum("hits"))).first()
    intercept = lit(math.log((positives + 1) / (n - positives + 1)))
    effect_dfs = [
        counts.sparkSession.range(1, numPartitions=1)
        .select(lit(_INTERCEPT), lit(None).cast("string"), intercept)
        .toDF("feature", "value", "effect")
    ]
    counts = counts.withColumn("_log_odds", intercept)
    for feature in feature_cols:
        effect_dfs.append(materialize(_fit_effects(counts, feature)))
        counts = _add_effects(counts, effect_dfs[-1], feature)
    return reduce(DataFrame.union, effect_dfs)


def predict(df: DataFrame, model: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add `probability`, strictly between 0 and 1. Unseen feature values have no effect."""
    intercept = model.where(col("feature") == _INTERCEPT).first()["effect"]
    scored = df.withColumn("_log_odds", lit(intercept))
    for feature in feature_cols:
        scored = _add_effects(scored, model, feature)
    return scored.withColumn("probability", _probability()).drop("_log_odds")


def _fit_effects(counts: DataFrame, feature: str) -> DataFrame:
    n = col("n")
    positives = col("hits")
    expected_rate = col("expected_rate")
    value_stats = counts.groupBy(col(feature).cast("string").alias("value")).agg(
        F.sum(n).alias("n"),
        F.sum(positives).alias("hits"),
        (F.sum(n * _probability()) / F.sum(n)).alias("expected_rate"),
    )
    binomial_variance = n * expected_rate * (1 - expected_rate)
    excess_variance = F.sum(
        (positives - n * expected_rate) ** 2 / binomial_variance - 1
    ) / F.sum(binomial_variance)
    prior_variance = value_stats.agg(
        _clamp(excess_variance, _LEAST_VARIANCE, _GREATEST_VARIANCE)
    ).scalar()
    prior_n = col("prior_n")
    smoothed_rate = (positives + prior_n * expected_rate) / (n + prior_n)
    return value_stats.withColumn(
        "prior_n", 1 / (prior_variance * expected_rate * (1 - expected_rate))
    ).select(
        lit(feature).alias("feature"),
        "value",
        (_logit(smoothed_rate) - _logit(expected_rate)).alias("effect"),
    )


def _add_effects(df: DataFrame, model: DataFrame, feature: str) -> DataFrame:
    effects = (
        model.where(col("feature") == feature).drop("feature").toDF("_value", "_effect")
    )
    return (
        df.join(effects, col(feature).cast("string").eqNullSafe(col("_value")), "left")
        .withColumn("_log_odds", col("_log_odds") + zeroifnull("_effect"))
        .drop("_value", "_effect")
    )


def _probability() -> Column:
    return 1 / (1 + exp(-_clamp(col("_log_odds"), -_MAX_LOG_ODDS, _MAX_LOG_ODDS)))


def _logit(probability: Column) -> Column:
    return log(probability / (1 - probability))


def _clamp(value: Column, lower: float, upper: float) -> Column:
    return least(greatest(value, lit(lower)), lit(upper))
