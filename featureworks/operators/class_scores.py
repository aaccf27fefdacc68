"""Classification metrics.

Inputs must have non-null ``label`` and ``prediction`` columns. Each row counts as one prediction unless a ``weight``
column gives its frequency. A group's classes are the union of its labels and predictions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureworks.cluster import checkpoint
from featureworks.functions.columns import exact_mean
from featureworks.operators.joins import null_safe_join

METRIC_NAMES = ("accuracy", "macro_f1", "kappa")


def _weight_column(weight: str | None) -> Column:
    return (F.col(weight) if weight else F.lit(1)).cast("bigint")


def compute_confusion_matrix(
    predictions: DataFrame,
    by: Sequence[str],
    weight: str | None = None,
    classes: Sequence[str] = (),
) -> DataFrame:
    """Count each ``(label, prediction)`` pair per group, including zero counts and any additional ``classes``."""
    group_cols = [*by, "label", "prediction"]
    counts_df = checkpoint(
        predictions.groupBy(*group_cols).agg(F.sum(_weight_column(weight)).alias("n"))
    )
    class_names = F.array("label", "prediction", *map(F.lit, classes))
    labels_df = counts_df.select(*by, F.explode(class_names).alias("label")).distinct()
    all_pairs_df = null_safe_join(
        labels_df, labels_df.withColumnRenamed("label", "prediction"), by, "inner"
    )
    return (
        counts_df.unionByName(all_pairs_df.withColumn("n", F.lit(0)))
        .groupBy(*group_cols)
        .agg(F.sum("n").alias("n"))
    )


def compute_class_metrics(
    predictions: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute ``n_true``, ``n_predicted``, ``n_correct`` and ``f1`` per group and ``class_name``."""
    n = _weight_column(weight)
    zero = F.lit(0).cast("bigint")
    n_correct = F.when(F.col("label") == F.col("prediction"), n).otherwise(zero)
    field_names = ("class_name", "n_true", "n_predicted", "n_correct")
    records = [
        (F.col("label"), n, zero, n_correct),
        (F.col("prediction"), zero, n, zero),
    ]
    structs = F.array(
        *[
            F.struct(*[value.alias(name) for value, name in zip(record, field_names)])
            for record in records
        ]
    )
    totals = predictions.select(*by, F.inline(structs)).groupBy(*by, "class_name")
    totals = totals.agg(*[F.sum(name).alias(name) for name in field_names[1:]])
    return totals.withColumn(
        "f1",
        F.try_divide(2 * F.col("n_correct"), F.col("n_true") + F.col("n_predicted")),
    )


def compute_f1_by_class(
    predictions: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return :func:`compute_class_metrics` with the group's unweighted mean F1 added to each row as ``macro_f1``."""
    return compute_class_metrics(predictions, by, weight).withColumn(
        "macro_f1", F.avg("f1").over(Window.partitionBy(*by))
    )


def compute_accuracy(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the count and fraction of correct predictions per group."""
    n = F.count("*")
    n_correct = F.count_if(F.col("label") == F.col("prediction"))
    counts_df = predictions.groupBy(*by).agg(n.alias("n"), n_correct.alias("n_correct"))
    return counts_df.withColumn("accuracy", F.try_divide("n_correct", "n"))


def compute_classification_metrics(
    predictions: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute ``n``, ``accuracy``, ``macro_f1``, Cohen's ``kappa`` and ``expected`` chance agreement in one pass.

    Kappa is null when the expected agreement is 1. Counts are multiplied as exact decimals to avoid overflow and
    to keep a kappa of exactly 0 free of rounding error.
    """
    n, n_correct = F.sum("n_true"), F.sum("n_correct")
    marginal_product_sum = F.sum(
        _decimal_product(F.col("n_true"), F.col("n_predicted"))
    )
    numerator = _decimal_product(n, n_correct) - marginal_product_sum
    denominator = _decimal_product(n, n) - marginal_product_sum
    return (
        compute_class_metrics(predictions, by, weight)
        .groupBy(*by)
        .agg(
            n.alias("n"),
            F.try_divide(n_correct, n).alias("accuracy"),
            exact_mean("f1").alias("macro_f1"),
            F.try_divide(numerator.cast("double"), denominator.cast("double")).alias(
                "kappa"
            ),
            F.try_divide(
                marginal_product_sum.cast("double"),
                _decimal_product(n, n).cast("double"),
            ).alias("expected"),
        )
    )


def _decimal_product(left: Column, right: Column) -> Column:
    return left.cast("decimal(18,0)") * right.cast("decimal(18,0)")
