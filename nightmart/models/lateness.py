"""Predict which shipments will arrive after their commit date."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    exp,
    lit,
    log,
    log1p,
    percentile,
    signum,
    struct,
)

from nightmart.functions.text import lower_ascii
from nightmart.operators.joins import skew_aware_join
from nightmart.sources.scratch import materialize

_BANDS = 32
_GROUPINGS = {"by_mode": ["mode"], "by_band": ["band"], "by_both": ["mode", "band"]}

# Pseudo-count of line items used to shrink each group's late rate towards the overall rate.
_SMOOTHING = 5


def score_lateness(line_items: DataFrame, load_date: date | None) -> DataFrame:
    """Predict ``late_probability`` for shipped line items loaded on ``load_date``, training on earlier loads.

    The model is a logistic regression on the signed log of the days from ship date to commit date, and on
    target encodings (late rates) of the ship mode, the quantile band of those days, and their combination.
    The encodings are joined as tables, so ship mode can have any cardinality. Training uses counts
    pre-aggregated by mode, days and label. Unless the training data contains both classes, every
    score is 0.5.
    """
    shipments = line_items.select(
        "l_orderkey",
        "l_linenumber",
        "load_date",
        lower_ascii(col("l_shipmode")).alias("mode"),
        (col("l_receiptdate") > col("l_commitdate")).alias("is_late"),
        datediff("l_commitdate", "l_shipdate").alias("days"),
    )
    label = col("is_late").cast("double").alias("label")
    history = (
        shipments.filter(col("load_date") < load_date)
        .groupBy("mode", "days", label)
        .count()
    )
    train_df = materialize(history, "shipments").dropna(subset=["days", "label"])
    scoring_df = shipments.filter(
        (col("load_date") == load_date) & col("days").isNotNull()
    )
    return _fit_and_score(scoring_df, train_df).select(
        "l_orderkey", "l_linenumber", "is_late", "late_probability"
    )


def _fit_and_score(scoring_df: DataFrame, train_df: DataFrame) -> DataFrame:
    late_count = F.sum(col("label") * col("count"))
    line_count = F.sum("count")
    quantiles = percentile(
        "days", [step / _BANDS for step in range(1, _BANDS)], col("count")
    )
    base_rate, boundaries = train_df.agg(late_count / line_count, quantiles).first()
    if base_rate is None or not 0 < base_rate < 1:
        return scoring_df.withColumn("late_probability", lit(0.5))

    band = sum(
        (col("days") > boundary).cast("int") for boundary in sorted(set(boundaries))
    )
    train_df, scoring_df = train_df.withColumn("band", band), scoring_df.withColumn(
        "band", band
    )
    for name, keys in _GROUPINGS.items():
        counts = train_df.groupBy(*keys).agg(
            struct(late_count.alias("late"), line_count.alias("lines")).alias(name)
        )
        counts = materialize(counts, name)
        train_df, scoring_df = (
            skew_aware_join(df, counts, keys, "left", null_safe=True)
            for df in (train_df, scoring_df)
        )

    # Use leave-one-out encoding for training, since a small group's late rate would otherwise leak the label.
    features = array_to_vector(
        array(*_build_features(base_rate, own_late=col("label"), own_lines=1))
    )
    regression = LogisticRegression(
        weightCol="count", regParam=1e-3, maxIter=50, tol=1e-4
    )
    model = regression.fit(train_df.withColumn("features", features))
    terms = (
        feature * float(weight)
        for feature, weight in zip(_build_features(base_rate), model.coefficients)
    )
    return scoring_df.withColumn(
        "late_probability", 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    )


def _build_features(
    base_rate: float, own_late: Column | int = 0, own_lines: int = 0
) -> list[Column]:
    def log_odds(counts: Column) -> Column:
        rate = (counts.late - own_late + _SMOOTHING * base_rate) / (
            counts.lines - own_lines + _SMOOTHING
        )
        rate = coalesce(rate, lit(base_rate))
        return log(rate / (1 - rate))

    return [
        signum("days") * log1p(F.abs("days")),
        *(log_odds(col(name)) for name in _GROUPINGS),
    ]
