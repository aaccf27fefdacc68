"""Test the shared operators, focusing on code paths that only large tables trigger."""

import itertools
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from featureworks import cluster
from featureworks.functions.columns import floor_to_multiple
from featureworks.operators import class_scores, encoding, joins, profile, splits
from featureworks.queries import (
    adverts,
    adverts_sql,
    estimates,
    estimates_sql,
    samples,
    samples_sql,
    verdicts,
)
from tests import slow_models
from tests.support import assert_matches_sql, assert_same_rows, get_executed_plan


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (adverts.car_indexed_rows, adverts_sql.INDEXED_ADVERTS),
        (estimates.predicted_vs_actual, estimates_sql.SCATTER_POINTS),
        (samples.label_encode, samples_sql.LABEL_CODES),
        (samples.kfold_stratified, samples_sql.STRATIFIED_FOLDS),
    ],
    ids=["categories", "lines", "labels", "folds"],
)
def test_results_match_sql_with_broadcast_disabled(
    spark, tables, monkeypatch, configure, report, sql
):
    monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result = report(spark, tables)
    assert "_salt" in get_executed_plan(result)
    assert_matches_sql(result, tables, sql)


def test_category_indexing_falls_back_from_inline_lookup_to_broadcast_join(
    spark, tables, monkeypatch
):
    assert "Join" not in get_executed_plan(adverts.car_indexed_rows(spark, tables))
    monkeypatch.setattr(joins, "TINY_TABLE_BYTES", 0)
    result = adverts.car_indexed_rows(spark, tables)
    assert get_executed_plan(result).count("BroadcastHashJoin") == 4
    assert_matches_sql(result, tables, adverts_sql.INDEXED_ADVERTS)


def test_salted_join_spreads_hot_key_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    fact_df = spark.range(6000).withColumn(
        "key", F.when(F.col("id") % 2 == 1, F.col("id") % 100)
    )
    lookup_df = spark.createDataFrame(
        [(None, "hot"), (1, "one"), (2, "unused")], "key bigint, name string"
    )
    joined_df = joins.salted_join(
        fact_df,
        lookup_df,
        joins.find_hot_keys(fact_df, ["key"], rows_per_salt=100),
        F.col("id"),
    )
    assert_same_rows(
        joined_df.collect(),
        joins.null_safe_join(fact_df, lookup_df, ["key"], "left").collect(),
    )
    assert (
        max(n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect())
        < 1500
    )


def test_size_estimate_accounts_for_long_values(spark):
    assert joins.materialize_with_size(
        spark.range(20).select(F.repeat(F.lit("x"), 1000).alias("text"))
    ).is_small
    assert not joins.materialize_with_size(
        spark.range(20).select(F.repeat(F.lit("x"), 1 << 20).alias("text"))
    ).is_small


@pytest.mark.parametrize("n", [0, 1, 10, 11, 5000])
def test_holdout_is_exact_for_any_size_with_string_keys(spark, monkeypatch, n):
    monkeypatch.setattr(splits, "SORTABLE_KEYS", 0)
    df = spark.range(n, numPartitions=3).select(
        F.concat(F.lit("é/"), "id").alias("key")
    )
    test_df = splits.side(splits.holdout_split(df, "key"), splits.TEST)
    assert {row.key for row in test_df.collect()} == set(
        slow_models.holdout_split([f"é/{i}" for i in range(n)])[1]
    )


def test_holdout_breaks_hash_ties_by_key(spark):
    key_by_hash = {}
    second_key = next(
        key
        for key in itertools.count()
        if key_by_hash.setdefault(slow_models.draw(key), key) != key
    )
    first_key = key_by_hash[slow_models.draw(second_key)]
    split_df = splits.holdout_split(
        spark.createDataFrame([(second_key,), (first_key,)], "key bigint"), "key"
    )
    assert dict(split_df.collect()) == {first_key: "test", second_key: "train"}


def test_folds_are_balanced_and_independent_of_partitioning(spark, configure):
    df = spark.range(1003).withColumn(
        "label", F.least(F.col("id") % 7, F.lit(2)).cast("string")
    )
    folds = splits.assign_folds(df, "id", 4, "label").toPandas().sort_values("id")
    sizes = folds.groupby(["label", "fold"]).size().unstack()
    assert (
        sizes.max(axis=1) - sizes.min(axis=1)
    ).max() <= 1 and sizes.sum().tolist() == [251, 251, 251, 250]
    configure("spark.sql.shuffle.partitions", "3")
    repartitioned_folds = (
        splits.assign_folds(df.repartition(5), "id", 4, "label")
        .toPandas()
        .sort_values("id")
    )
    assert repartitioned_folds.fold.tolist() == folds.fold.tolist()


def test_classification_metrics_match_hand_computed_values(spark):
    predictions_df = spark.createDataFrame(
        list(zip("0000011122", "0000111001")), "label string, prediction string"
    )
    expected = pytest.approx((0.6, (8 / 11 + 4 / 7) / 3, 18 / 58, 0.42))
    assert (
        class_scores.compute_classification_metrics(predictions_df).first()[1:]
        == expected
    )
    assert (
        class_scores.compute_classification_metrics(
            predictions_df.withColumn("times", F.lit(10**13)), weight="times"
        ).first()[1:]
        == expected
    )


def test_column_and_schema_helpers(spark):
    df = spark.createDataFrame(
        [(-1e-300,), (299999.99999999994,), (3e5,)], "value double"
    )
    floored_df = df.select(floor_to_multiple(F.col("value"), 100_000))
    assert [row[0] for row in floored_df.collect()] == [-100_000, 200_000, 300_000]
    assert df.select(encoding.reshape_to_sequence(F.lit([1, 2, 3, 4]), 2)).first()[
        0
    ] == [[1, 2], [3, 4]]
    assert profile.describe_schema(df).collect() == [(0, "value", "double", True)]


def test_predicate_pushdown_and_column_pruning(spark, tables, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    plan = get_executed_plan(estimates.best_fit_line(spark, tables))
    assert "EqualTo(split_name,test)" in plan and "scored_at" not in plan
    assert "ReadSchema: struct<listing_id:bigint>" in get_executed_plan(
        adverts.car_random_split(spark, tables)
    )


@pytest.mark.parametrize("report", [samples.holdout_split, adverts.car_random_split])
def test_splits_do_not_shuffle(spark, tables, report):
    assert "Exchange" not in get_executed_plan(report(spark, tables))


@pytest.mark.parametrize(
    "report",
    [verdicts.confusion_matrix, verdicts.cv_summary, adverts.car_feature_vectors],
)
def test_relational_reports_avoid_python_udfs_and_cross_joins(spark, tables, report):
    plan = get_executed_plan(report(spark, tables))
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        cluster.get_shared_dir(session)


def test_scratch_dir_is_created_under_shared_dir(spark):
    assert cluster.create_scratch_dir(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
