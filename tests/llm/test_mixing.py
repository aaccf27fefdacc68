"""Tests that source mixing meets its targets and that shard quotas are distributed as in a full shuffle."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from featureworks.llm import queries
from featureworks.llm.mixing import (
    compute_capped_targets,
    mix_sources,
    assign_cyclic_weights,
    compute_shard_quotas,
)
from tests.llm.corpora import (
    corpus,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_by_key, read_records


def reference_capped_allocation(sizes, weights, budget, max_epochs):
    capped = set()
    while True:
        remaining_budget = budget - sum(max_epochs * sizes[i] for i in capped)
        uncapped_weight = sum(weights[i] for i in range(len(sizes)) if i not in capped)
        targets = [
            (
                max_epochs * size
                if i in capped
                else remaining_budget * weights[i] / uncapped_weight
            )
            for i, size in enumerate(sizes)
        ]
        over_cap = {
            i for i, target in enumerate(targets) if target > max_epochs * sizes[i]
        }
        if not over_cap:
            return targets
        capped |= over_cap


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 1000), st.integers(1, 5)), min_size=1),
    st.sampled_from([0.5, 1.5, 3]),
)
def test_capped_targets_match_iterative_reallocation(sources, scale):
    sizes, weights = zip(*sources)
    args = sizes, weights, scale * sum(sizes), 2
    assert compute_capped_targets(*args) == pytest.approx(
        reference_capped_allocation(*args)
    )


@pytest.mark.parametrize("n_shards", [1, 7, 16, 200])
def test_shard_ranges_are_disjoint_and_sum_to_quotas(n_shards):
    quotas = np.array([100, 0, 37, 1])
    offsets, counts = map(
        np.array,
        zip(
            *(
                compute_shard_quotas(quotas, shard, n_shards, 3)
                for shard in range(n_shards)
            )
        ),
    )
    assert (counts.sum(axis=0) == quotas).all() and np.ptp(counts.sum(axis=1)) <= 1
    assert (offsets == counts.cumsum(axis=0) - counts).all()


def test_shard_quota_is_hypergeometric():
    samples = [
        compute_shard_quotas(np.array([300, 500]), 5, 8, seed)[1][0]
        for seed in range(1500)
    ]
    assert np.mean(samples) == pytest.approx(37.5, abs=0.5)
    assert np.var(samples) == pytest.approx(100 * 3 / 8 * 5 / 8 * 700 / 799, rel=0.12)


def test_mix_handles_skewed_and_edge_case_sources(spark):
    sources = ["hot"] * 3 + ["small", None, "unlisted"]
    rows = [(n, random_text(n, 1 + n % 7), sources[n % 6]) for n in range(6000)]
    rows += [
        (-1, None, "hot"),
        (-2, " ", "wordless"),
        (None, "no id", "small"),
        (-3, "w " * 50_000, "unlisted"),
    ]
    rows += [(-4, "repeated row", "small")] * 2
    docs = with_conflicting_columns(corpus(spark, rows))
    weights = {"hot": 1, "small": 9, None: 1, "wordless": 1, "absent": 1}
    mix = mix_sources(docs, weights, scale=0.25, n_shards=5)
    mixed_rows = mix.rows.withColumn("partition", F.spark_partition_id()).collect()
    targets = {row.source: row.target for row in mix.sources.collect()}
    assert sum(targets.values()) == pytest.approx(
        0.25 * sum(len((text or "").split()) for _, text, _ in rows)
    )
    assert {row.source for row in mixed_rows} == {
        "hot",
        "small",
        None,
    } and preserves_conflicting_columns(mixed_rows)
    for source, target in targets.items():
        assert (
            abs(sum(row.size for row in mixed_rows if row.source == source) - target)
            <= 7 / 2
        )
    id_counts = Counter(row.doc_id for row in mixed_rows)
    epochs_by_source = {
        source: {id_counts[n] for n in range(6000) if sources[n % 6] == source}
        for source in ("hot", None, "small")
    }
    assert epochs_by_source == {"hot": {0, 1}, None: {1, 2}, "small": {2}} and (
        id_counts[None],
        id_counts[-4],
    ) == (2, 4)

    assert all(row.shard == row.partition for row in mixed_rows)
    for shard in range(5):
        shard_rows = [row for row in mixed_rows if row.shard == shard]
        assert sum(row.size for row in shard_rows) == pytest.approx(
            sum(targets.values()) / 5, rel=0.15
        )
        assert len({row.source for row in shard_rows[:40]}) == 3
    rerun_df = mix_sources(docs.repartition(3), weights, scale=0.25, n_shards=5).rows
    assert rerun_df.collect() == [row[:-1] for row in mixed_rows]


def test_mix_meets_targets_and_collects_one_row_per_source(spark, monkeypatch):
    weights = {f"site{i}": 1 + i % 3 for i in range(40)}
    docs = corpus(
        spark, [(n, random_text(n, n % 7), f"site{n % 40}") for n in range(8000)]
    )
    original_collect = type(docs).collect
    collected_counts = []

    def counting_collect(df):
        rows = original_collect(df)
        collected_counts.append(len(rows))
        return rows

    monkeypatch.setattr(type(docs), "collect", counting_collect)
    mix = mix_sources(docs, weights, scale=0.9, n_shards=2)
    assert max(collected_counts) == len(weights)
    sampled_sizes = dict(mix.rows.groupBy("source").sum("size").collect())
    assert all(
        abs(sampled_sizes[row.source] - row.target) <= 6 / 2
        for row in mix.sources.collect()
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = corpus(
        spark,
        [(0, "", source) for source in ("b", None, "\U0001d11e", "B", "￮", "", "b")],
    )
    assert assign_cyclic_weights(docs, (5, 2, 1)) == {
        "": 5,
        "B": 2,
        "b": 1,
        "￮": 5,
        "\U0001d11e": 2,
        None: 1,
    }


def test_report_meets_targets_within_tolerance(spark, tables):
    rows = collect_by_key(queries.source_mix(spark, tables), "doc_id")
    rows_by_source = {}
    for document in sorted(
        read_records(tables, "documents"), key=lambda document: document["source"]
    ):
        row = rows[document["doc_id"]]
        assert row["size"] == len(document["text"].encode().split())
        assert row["taken"] == row["size"] * len(row["shards"]) <= 2 * row["size"]
        rows_by_source.setdefault(document["source"], []).append(row)
    sizes = [
        sum(row["size"] for row in source_rows)
        for source_rows in rows_by_source.values()
    ]
    targets = reference_capped_allocation(
        sizes, (5, 2, 1) * len(sizes), 1.5 * sum(sizes), 2
    )
    for source_rows, size, target in zip(rows_by_source.values(), sizes, targets):
        assert all(
            (row["source_size"], row["target"]) == (size, pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
