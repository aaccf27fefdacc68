"""Tests for each corpus pipeline stage on typical, edge-case and empty input."""

from collections import Counter

import corpus_pipeline
from featureworks.cluster import checkpoint_to_parquet
from featureworks.sources.tables import read_table
from tests.llm.corpora import preserves_conflicting_columns, with_conflicting_columns
from tests.support import read_records, write_with_table_schema


def test_each_stage_handles_injected_and_edge_case_rows(spark, tables):
    documents = read_records(tables, "documents")
    benchmark_text = read_records(tables, "benchmark")[0]["text"]
    good_ids = {
        label["doc_id"] for label in read_records(tables, "labels") if label["quality"]
    }
    base_text, *other_texts = [
        row["text"]
        for row in documents
        if row["doc_id"] in good_ids and 1500 < row["n_chars"] < 3000
    ][:4]
    # The low-quality text is synthetic.
    injected = {
        5000: "buy!! " * 300,
        5001: base_text,
        5002: f"{base_text} Edit.",
        5003: "\n".join([*other_texts, benchmark_text]),
    }
    edge_cases = [
        (None, base_text),
        (5004, None),
        (5005, ""),
        (5006, "\n".join([base_text] * 100)),
        (5001, base_text),
    ]
    extra_rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*injected.items(), *edge_cases]
    ]
    docs = read_table(spark, tables, "documents")
    docs = with_conflicting_columns(
        docs.union(spark.createDataFrame(extra_rows, docs.schema).coalesce(1))
    )

    columns, id_counts_per_stage = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, tables), name)
        rows = docs.collect()
        assert docs.columns == columns + ["shard", "slot"] * (
            name == "sharding"
        ) and preserves_conflicting_columns(rows)
        id_counts_per_stage.append(Counter(row.doc_id for row in rows))
    filtered, deduped, decontaminated, mixed, sharded = id_counts_per_stage
    assert good_ids <= filtered.keys() and injected.keys() - filtered.keys() == {5000}
    assert deduped < filtered and injected.keys() & deduped.keys() == {5003}
    assert (
        decontaminated < deduped
        and 5003 not in decontaminated
        and decontaminated.total() > 0.7 * len(documents)
    )
    assert mixed.keys() <= decontaminated.keys() and set(mixed.values()) == {1, 2}
    assert sharded == mixed and {row.shard for row in rows} == set(range(16))


def test_pipeline_handles_empty_tables(spark, tiny_tables, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        write_with_table_schema(tiny_tables, name, [], tmp_path / f"{name}.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result.columns
        == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]
        and result.collect() == []
    )
