import random
import zlib
from collections import Counter, defaultdict

import numpy as np

from tastemill.llm import queries
from tastemill.llm.sharding import (
    ShardConfig,
    assign_shards,
    link_identical_texts,
    stored_size,
    write_shards,
)
from tests.llm.corpora import make_documents_df, random_text, with_edge_case_rows
from tests.support import data_dir, sort_rows, read_records, rows


def assert_shards_balanced(assignments: list, n_shards: int, slack: float = 0) -> None:
    mean_shard_size = sum(row.size for row in assignments) / n_shards
    max_row_size = max(row.size for row in assignments)
    assert {row.shard for row in assignments} <= set(range(n_shards))
    for shard in range(n_shards):
        shard_rows = [row for row in assignments if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert (
            abs(sum(row.size for row in shard_rows) - mean_shard_size)
            <= slack * mean_shard_size + max_row_size
        )


def run_sharding(
    spark, n_items: int, edges: list[tuple], config: ShardConfig
) -> tuple[list, float]:
    items_df = spark.range(n_items).selectExpr("id AS doc_id", "10 + id % 7 AS size")
    assignments = assign_shards(
        items_df, spark.createDataFrame(edges, "a bigint, b bigint"), config
    ).collect()
    shard_by_doc = {row.doc_id: row.shard for row in assignments}
    assert len(assignments) == len(shard_by_doc) == n_items
    return assignments, np.mean(
        [
            shard_by_doc[a] != shard_by_doc[b]
            for a, b in edges
            if a in shard_by_doc and b in shard_by_doc
        ]
    )


def test_label_propagation_reduces_edge_cut_without_isolated_documents(spark):
    rng = random.Random(14)
    edges = [
        (n, n // 10 * 10 + (n + rng.randint(1, 9)) % 10)
        for n in range(800)
        for _ in range(5)
    ]
    _, hash_cut_ratio = run_sharding(spark, 800, edges, ShardConfig(4, max_sweeps=0))
    assignments, cut_ratio = run_sharding(
        spark,
        800,
        [*edges, (1, None), (2, 5000), (3, 3)],
        ShardConfig(4, 0.05, max_sweeps=8),
    )
    assert_shards_balanced(assignments, 4, slack=0.05)
    assert hash_cut_ratio > 0.7 and cut_ratio < 0.2


def test_oversized_component_fills_shard_without_exceeding_capacity(spark, scaled_out):
    assignments, _ = run_sharding(
        spark, 900, [(0, n) for n in range(1, 300)], ShardConfig(8)
    )
    assert_shards_balanced(assignments, 8)
    assert (
        max(Counter(row.shard for row in assignments if row.doc_id < 300).values())
        > 100
    )


def test_assigns_all_edge_case_rows_and_preserves_columns(spark):
    rng = random.Random(15)
    docs_df = make_documents_df(
        spark,
        with_edge_case_rows(
            [random_text(rng, 30_000), *(random_text(rng, 30) for _ in range(50))]
        ),
    )
    items_df = docs_df.withColumn("size", stored_size())
    assignments = assign_shards(
        items_df.selectExpr("*", "'old' AS shard"),
        link_identical_texts(docs_df),
        ShardConfig(5),
    ).collect()
    assert sort_rows(row[:-2] for row in assignments) == rows(items_df)
    assert_shards_balanced(assignments, 5)


def test_writes_documents_in_shard_and_slot_order(spark, tmp_path):
    docs_df = spark.range(60).selectExpr("id AS doc_id", "repeat('x', id % 50) AS text")
    write_shards(
        docs_df,
        link_identical_texts(docs_df),
        ShardConfig(3),
        str(tmp_path / "out.parquet"),
    )
    written_rows = read_records(str(tmp_path), "out")
    assert sort_rows((row["doc_id"], row["text"]) for row in written_rows) == rows(
        docs_df
    )
    shard_slots = [(row["shard"], row["slot"]) for row in written_rows]
    assert shard_slots == sorted(set(shard_slots)) and shard_slots[-1][0] == 2


def test_empty_input_returns_no_assignments(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        rows(
            assign_shards(
                docs_df.withColumn("size", stored_size()),
                link_identical_texts(docs_df),
                ShardConfig(1),
            )
        )
        == []
    )


def test_sample_documents(spark):
    folder = data_dir("sf0.01")
    texts = {
        doc["doc_id"]: doc["text"].encode() for doc in read_records(folder, "documents")
    }
    assignments = queries.document_shards(spark, folder).collect()
    shards_by_text = defaultdict(set)
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert sort_rows(row[:4] for row in assignments) == sort_rows(expected)
    assert_shards_balanced(assignments, 16)
    for row in assignments:
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert len(shards_by_text) < len(texts) and all(
        len(shards) == 1 for shards in shards_by_text.values()
    )
