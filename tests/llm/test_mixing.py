import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from tastemill.llm import queries
from tastemill.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.llm.corpora import (
    make_documents_df,
    random_text,
    with_conflicting_columns,
    with_edge_case_rows,
    split_words,
)
from tests.support import data_dir, sort_rows, read_records, rows


def compute_sizes_and_targets(docs: list[tuple]) -> tuple[dict, dict]:
    sizes = Counter()
    for _, text, source in docs:
        sizes[source] += len(split_words(text))
    source_names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[n % 3] for n, name in enumerate(source_names)}
    targets = {}
    while weights:
        scale = Fraction(sizes.total() - sum(targets.values()), sum(weights.values()))
        for name in [
            name for name in weights if scale * weights[name] > 3 * sizes[name]
        ] or list(weights):
            targets[name] = min(scale * weights.pop(name), 3 * sizes[name])
    return sizes, targets


def assert_matches_targets(plan: list, docs: list[tuple]) -> None:
    assert sort_rows((row.doc_id, row.size) for row in plan) == sort_rows(
        (doc_id, len(split_words(text))) for doc_id, text, _ in docs
    )
    (sizes, targets), by_source = compute_sizes_and_targets(docs), defaultdict(list)
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        assert row.copies <= 3 and (
            abs(row.copies - row.target / row.source_size) < 1
            if row.size
            else not row.copies
        )
        by_source[row.source].append(row)
    for source, group in by_source.items():
        assert (
            abs(sum(row.size * row.copies for row in group) - targets[source])
            <= max(row.size for row in group) / 2
        )


def make_corpus() -> list[tuple]:
    rng = random.Random(13)
    sources = rng.choices(
        ["big", "Zed", "é", "￿", "😀", None], [40, 8, 1, 4, 9, 5], k=400
    )
    docs = [
        (1000 + n, random_text(rng, rng.choice([1, 5, 30, 90])), source)
        for n, source in enumerate(sources)
    ]
    return [
        *docs,
        *with_edge_case_rows([random_text(rng, 20_000), "b"]),
        (7, "", "wordless"),
        *[(8, "one two", "clones")] * 200,
    ]


def test_source_totals_are_within_half_a_document_of_targets(spark, both_plans):
    assert_matches_targets(
        plan_mix(make_documents_df(spark, make_corpus()), queries.MIX_CONFIG).collect(),
        make_corpus(),
    )


def test_mix_replicates_full_rows_as_planned_regardless_of_partitioning(spark):
    expected_counts = Counter()
    for row in plan_mix(
        make_documents_df(spark, make_corpus()), queries.MIX_CONFIG
    ).collect():
        expected_counts[row.doc_id, row.source, row.size] += row.copies
    mixed = mix_sources(
        make_documents_df(spark, make_corpus()[::-1], partitions=7), queries.MIX_CONFIG
    )
    assert mixed.columns == make_documents_df(spark, []).columns
    sampled_rows = rows(mixed)
    assert set(sampled_rows) <= set(with_conflicting_columns(make_corpus()))
    assert (
        Counter((row[0], row[2], len(split_words(row[1]))) for row in sampled_rows)
        == expected_counts
    )


def test_samples_duplicates_individually_and_excludes_unconfigured_sources(spark):
    docs = [(1, "a b", None)] * 100 + [(2, "c d", "other")] * 40
    plan = plan_mix(make_documents_df(spark, docs), MixConfig({None: 1}))
    assert Counter(rows(plan, "doc_id", "copies")) == {
        (1, 1): 60,
        (1, 2): 40,
        (2, 0): 40,
    }


def test_sampling_rate_is_proportional_to_importance(spark):
    docs = [(n, "w " * (1 + n % 3), "only") for n in range(9000)]
    plan = plan_mix(
        make_documents_df(spark, docs),
        MixConfig([1], share=0.7, importance=lambda size: size),
    ).collect()
    sampling_rates = [
        np.mean([row.copies for row in plan if row.size == size]) for size in (1, 2, 3)
    ]
    assert sampling_rates == pytest.approx([0.3, 0.6, 0.9], abs=0.03)


@pytest.mark.parametrize("docs", [[], [(1, None, None)]])
def test_mix_is_empty_when_input_has_no_words(spark, docs):
    assert rows(mix_sources(make_documents_df(spark, docs), queries.MIX_CONFIG)) == []


def test_matches_targets_on_sample_documents(spark):
    sample_dir = data_dir("sf0.01")
    plan = queries.source_mix(spark, sample_dir).collect()
    assert all(row.taken == row.size * row.copies for row in plan)
    assert_matches_targets(
        plan,
        [
            (doc["doc_id"], doc["text"], doc["source"])
            for doc in read_records(sample_dir, "documents")
        ],
    )
