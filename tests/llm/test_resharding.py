"""Tests that resharding preserves all rows, balances shard sizes and minimises data movement."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featureworks.llm import queries, resharding
from featureworks.llm.min_cost_flow import plan_min_cost_transfers
from featureworks.llm.resharding import ShardedCorpus, reshard
from tests.llm.corpora import (
    corpus,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_records


def size_of(row):
    return len((row["text"] or "").encode()) + 1


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.slot):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 20), st.integers(0, 20), st.sampled_from("abc")),
        min_size=1,
        max_size=8,
    )
)
def test_min_cost_flow_moves_only_shard_and_zone_surplus(shards):
    sizes, capacities, zones = map(list, zip(*shards))
    capacities[-1] += max(0, sum(sizes) - sum(capacities))
    transfers = plan_min_cost_transfers(
        dict(enumerate(sizes)), capacities, dict(enumerate(zones))
    )
    outflow = Counter()
    inflow = Counter()
    zone_surplus = Counter()
    for (src, dst), amount in transfers.items():
        outflow[src] += amount
        inflow[dst] += amount
    for shard, (size, capacity) in enumerate(zip(sizes, capacities)):
        assert outflow[shard] == size and inflow[shard] <= capacity
        assert transfers.get((shard, shard), 0) == min(size, capacity)
        zone_surplus[zones[shard]] += size - capacity
    cross_zone_flow = sum(
        amount for (src, dst), amount in transfers.items() if zones[src] != zones[dst]
    )
    assert cross_zone_flow == (+zone_surplus).total()


def test_min_cost_flow_handles_many_shards_and_rejects_insufficient_capacity():
    sizes = dict(enumerate(random.Random(0).choices(range(100), k=5000)))
    assert sum(plan_min_cost_transfers(sizes, [50] * 6000).values()) == sum(
        sizes.values()
    )
    with pytest.raises(ValueError, match="hold"):
        plan_min_cost_transfers({0: 5}, [2, 2])


def test_changing_shard_count_rewrites_only_split_files(
    spark, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr(resharding, "BLOCKS_PER_SHARD", 50)
    configure("spark.sql.files.maxPartitionBytes", "20k")
    rows = (
        [(n, random_text(n, n % 30)) for n in range(400)]
        + [(1, "repeated row")] * 200
        + [(None, None, None), (5, "")]
    )
    docs = with_conflicting_columns(corpus(spark, rows))
    source_path = str(tmp_path / "old 50%+")
    docs.coalesce(1).write.option("parquet.block.row.count.limit", 100).parquet(
        source_path
    )
    initial_corpus = reshard(
        ShardedCorpus.of(spark.read.parquet(source_path)), 4, str(tmp_path / "four")
    ).corpus
    before = group_by_shard(initial_corpus.read().collect())
    assert [row[:2] for shard in range(4) for row in before[shard]] == [
        row[:2] for row in rows
    ]
    sizes = [sum(map(size_of, before[shard])) for shard in range(4)]
    assert max(sizes) < 1.1 * min(sizes) and preserves_conflicting_columns(before[0])

    # Merge shard 3 into shard 0 and move half of shard 2's bytes to shard 1.
    capacities = [sizes[0] + sizes[3], sizes[1] + sizes[2] // 2 + 1, sizes[2] // 2]
    loaded_corpus = ShardedCorpus.load(spark, str(tmp_path / "four"))
    result = reshard(
        loaded_corpus,
        capacities,
        str(tmp_path / "three"),
        zones={0: "east", 3: "east", 1: "west", 2: "west"},
    )
    after = group_by_shard(result.corpus.read().collect())
    assert_same_rows(
        [row[:2] for shard in after.values() for row in shard],
        [row[:2] for row in rows],
    )
    assert (
        after[0][: len(before[0])] == before[0]
        and after[2] == before[2][: len(after[2])]
    )
    assert {row[:2] for row in result.transfers.collect()} == {
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 0),
        (2, 1),
    }
    result_paths = {file.path for file in result.corpus.files}
    assert [
        file.shard for file in initial_corpus.files if file.path not in result_paths
    ] == [2]


def test_reshard_handles_few_rows_oversized_row_and_stale_shard_column(spark, tmp_path):
    docs = corpus(spark, ["x" * 500_000, "a", None]).selectExpr("*", "'stale' AS shard")
    rows = reshard(ShardedCorpus.of(docs), 16, str(tmp_path)).corpus.read().collect()
    assert sorted(row.doc_id for row in rows) == [0, 1, 2] and group_by_shard(
        rows
    ).keys() <= set(range(16))


def test_report_balances_sixteen_shards(spark, tables):
    documents = read_records(tables, "documents")
    rows = queries.shard_assignment(spark, tables).collect()
    expected = [
        (row["doc_id"], size_of(row), zlib.crc32(row["text"].encode()), "bytes")
        for row in documents
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    sizes = [sum(row.size for row in shard) for shard in group_by_shard(rows).values()]
    assert len(sizes) == 16 and max(sizes) - min(sizes) <= 2 * max(
        row.size for row in rows
    )
