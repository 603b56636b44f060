import random
from collections import Counter

import pytest

import corpus_pipeline
from tastemill.llm.corpus import materialize_and_clean_shuffle
from tastemill.llm.queries import read_input_table
from tests.llm.corpora import (
    make_documents_df,
    random_text,
    with_conflicting_columns,
    with_edge_case_rows,
    split_words,
)
from tests.llm.test_packing import encode_text
from tests.llm.test_simhash import brute_force_clusters
from tests.support import data_dir, read_records, rows


def test_each_stage_transforms_previous_stage_output(spark):
    folder = data_dir("sf0.01")
    docs_df = read_input_table(spark, folder, "documents")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_and_clean_shuffle(stage(spark, docs_df, folder))
        assert docs_df.dtypes == read_input_table(spark, folder, "documents").dtypes
        outputs[name] = rows(docs_df, "doc_id", "text")

    accepted_docs = dict(outputs["quality"])
    confusion = Counter(
        (row["quality"], row["doc_id"] in accepted_docs)
        for row in read_records(folder, "labels")
    )
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.1 * confusion[0, False]
    )
    assert (
        len(outputs["exact_dedup"])
        == len({"".join(split_words(text)) for text in accepted_docs.values()})
        < len(accepted_docs)
    )
    assert [n for n, _ in outputs["near_dedup"]] == sorted(
        {
            component_id
            for *_, component_id in brute_force_clusters(outputs["exact_dedup"])
        }
    )
    assert (
        set(outputs["mixing"]) < set(outputs["near_dedup"])
        and max(Counter(outputs["mixing"]).values()) == 3
    )

    packed_counts = Counter()
    expected_counts = Counter()
    for doc_id, length in rows(corpus_pipeline.run(spark, folder), "doc_id", "length"):
        packed_counts[doc_id] += length
    for doc_id, text in outputs["mixing"]:
        expected_counts[doc_id] += len(encode_text(text))
    assert packed_counts == expected_counts


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, name, stage):
    rng = random.Random(16)
    folder = data_dir("sf0.001")
    docs = with_edge_case_rows(
        [random_text(rng, 50_000), *(random_text(rng, 40) for _ in range(20))]
    )
    assert rows(stage(spark, make_documents_df(spark, []), folder)) == []
    result = rows(stage(spark, make_documents_df(spark, docs), folder))
    assert result and (
        name == "packing" or set(result) <= set(with_conflicting_columns(docs))
    )
