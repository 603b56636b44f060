import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tastemill.llm import queries
from tastemill.llm.simhash import (
    find_hamming_links,
    drop_near_duplicates,
    simhash_components,
)
from tests.llm.corpora import (
    make_documents_df,
    random_text,
    with_edge_case_rows,
    split_words,
)
from tests.support import data_dir, sort_rows, read_records, rows


def fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[n : n + 3])
        for n in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    return components


def pairs_within_radius(fingerprints, radius: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(sorted(set(fingerprints)), 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def brute_force_clusters(docs: list[tuple]) -> list[tuple]:
    fingerprints = [(doc[0], fingerprint(doc[1])) for doc in docs]
    components = connected_components(
        [fp for _, fp in fingerprints],
        pairs_within_radius([fp for _, fp in fingerprints], 2),
    )
    return [
        (
            n,
            fp,
            min(
                (
                    m
                    for m, other_fp in fingerprints
                    if other_fp in components[fp] and m is not None
                ),
                default=None,
            ),
        )
        for n, fp in fingerprints
    ]


def make_corpus() -> list[tuple]:
    rng = random.Random(8)
    revisions = [random_text(rng, 900)]
    for _ in range(40):
        revisions.append(f"{revisions[-1]} {random_text(rng, 3)}")
    return with_edge_case_rows(
        [
            *rng.sample(revisions, 41),
            *[revisions[3].upper()] * 30,
            random_text(rng, 70_000),
            "a b c d",
        ]
    )


def test_components_match_brute_force(spark, both_plans):
    actual = [
        (n, fp % 2**64, component_id)
        for n, fp, component_id in simhash_components(
            make_documents_df(spark, make_corpus())
        ).collect()
    ]
    assert sort_rows(actual) == sort_rows(brute_force_clusters(make_corpus()))
    assert (
        len({component_id for *_, component_id in actual})
        < len({fp for _, fp, _ in actual}) - 10
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_hamming_links_are_within_radius_and_match_brute_force_connectivity(
    spark, radius
):
    rng = random.Random(radius)
    fingerprints = {0, -1, -(2**63)}
    while len(fingerprints) < 150:
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(
                [0, 1, 5, 9, 17, 31, 32, 40, 47, 55, 62, 63], rng.randint(1, 4)
            )
        )
        fingerprints.add(
            ((rng.choice(sorted(fingerprints)) ^ flip_mask) + 2**63) % 2**64 - 2**63
        )
    edges = rows(
        find_hamming_links(
            spark.createDataFrame([(fp,) for fp in fingerprints], "fingerprint bigint"),
            radius,
        )
    )
    assert len(set(edges)) == len(edges) and set(edges) <= set(
        pairs_within_radius(fingerprints, radius)
    )
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, pairs_within_radius(fingerprints, radius)
    )


def test_deduplication_keeps_one_full_row_per_component(spark):
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, make_corpus()))
    assert deduplicated_df.columns == make_documents_df(spark, []).columns
    component_ids = {
        fp: component_id for _, fp, component_id in brute_force_clusters(make_corpus())
    }
    components = connected_components(
        component_ids, pairs_within_radius(component_ids, 2)
    )
    expected = {
        (min(components[fp]), component_id)
        for fp, component_id in component_ids.items()
    }
    assert sort_rows(
        (min(components[fingerprint(row.text)]), row.doc_id)
        for row in deduplicated_df.collect()
    ) == sort_rows(expected)


def test_empty_input_returns_no_components(spark):
    assert (
        rows(simhash_components(make_documents_df(spark, [])))
        == rows(drop_near_duplicates(make_documents_df(spark, [])))
        == []
    )


def test_sample_documents(spark):
    folder = data_dir("sf0.01")
    expected = brute_force_clusters(
        [(doc["doc_id"], doc["text"]) for doc in read_records(folder, "documents")]
    )
    assert rows(queries.near_duplicates(spark, folder)) == sort_rows(
        (n, f"{fp:016x}", component_id) for n, fp, component_id in expected
    )
