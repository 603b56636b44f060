import re
from functools import partial
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tastemill.operators import replay
from tastemill.plans import documents, tables
from tastemill.queries.common import read_table
from tastemill.queries.documents import REPLAY_REQUESTS_SQL, UPSERT_DOCS_SQL
from tastemill.schemas import DOC_REQUESTS, RATING_FIELDS, RATINGS
from tastemill.sources.store import Store
from tests.support import (
    Stopped,
    assert_matches_sql,
    executed_plans,
    sort_rows,
    rows,
    stopping_at_commit,
)


@pytest.fixture
def requests(spark, odd_dir):
    return read_table(spark, odd_dir, "doc_requests")


@pytest.fixture
def filled(odd_dir, store):
    tables.adopt(f"{odd_dir}/ratings.parquet", store, "ratings")
    return store


def apply_sequentially(ratings, requests, null_id_status="invalid"):
    """Apply the requests in the given order and return their outcomes and the final table rows."""
    stored = {
        row["doc_id"]: [row[name] for name in ["doc_version", *RATING_FIELDS]]
        for row in ratings
    }
    history = []
    for request in requests:
        verb, doc_id, payload = (
            request["verb"],
            request["doc_id"],
            [request.get(name) for name in RATING_FIELDS],
        )
        if verb == "insert" and doc_id is None:
            doc_id = f"new:{request['seq']}"
        if verb not in replay.VERBS or doc_id is None:
            status = null_id_status if verb in replay.VERBS else "invalid"
        elif doc_id not in stored and verb in ("insert", "upsert"):
            status, stored[doc_id] = "created", [1, *payload]
        elif doc_id not in stored:
            status = "missing"
        elif verb == "delete":
            status, _ = "deleted", stored.pop(doc_id)
        elif verb in ("get", "insert"):
            status = "found" if verb == "get" else "exists"
        elif (
            verb == "update_versioned"
            and request["expected_version"] != stored[doc_id][0]
        ):
            status = "conflict"
        else:
            version, *old = stored[doc_id]
            status, stored[doc_id] = "updated", [
                version + 1,
                *(a if b is None else b for a, b in zip(old, payload)),
            ]
        after = (
            stored[doc_id] if doc_id in stored and status != "invalid" else [None] * 6
        )
        history.append((request["seq"], doc_id, status, *after))
    return sorted(history), sort_rows(
        (doc_id, *document) for doc_id, document in stored.items()
    )


def requests_by_seq(requests, verb=None):
    return sorted(
        (row for row in requests if verb in (None, row["verb"])),
        key=lambda row: row["seq"],
    )


def test_inserts_match_sequential_replay(odd, requests, filled, both_plans):
    outcomes = {row[0]: row[1:] for row in rows(documents.insert(requests, filled))}

    stored = {
        row["doc_id"]: tuple(row[name] for name in ["doc_version", *RATING_FIELDS])
        for row in odd["ratings"]
    }
    for request in requests_by_seq(odd["doc_requests"], "insert"):
        status, doc_id, *document = outcomes.pop(request["seq"])
        assert doc_id == request["doc_id"] or (
            request["doc_id"] is None and doc_id and doc_id not in stored
        )
        assert status == ("exists" if doc_id in stored else "created")
        assert tuple(document) == stored.setdefault(
            doc_id, (1, *(request[name] for name in RATING_FIELDS))
        )
    assert not outcomes
    assert rows(filled.read("ratings")) == sort_rows(
        (doc_id, *document) for doc_id, document in stored.items()
    )


def test_delete_removes_only_requested_documents(odd, requests, filled):
    before = rows(filled.read("ratings"))
    documents.delete(requests, filled)
    deleted_ids = {
        row["doc_id"] for row in odd["doc_requests"] if row["verb"] == "delete"
    }
    assert rows(filled.read("ratings")) == [
        row for row in before if row[0] not in deleted_ids
    ]


@pytest.mark.parametrize("verb", [None, "update", "update_versioned"])
def test_stored_outcomes_and_table_match_sequential_replay(
    odd, requests, filled, both_plans, verb
):
    with executed_plans() as plans:
        documents.apply_log(requests, filled, verb=verb)
    expected = apply_sequentially(
        odd["ratings"],
        requests_by_seq(odd["doc_requests"], verb),
        "missing" if verb else "invalid",
    )
    assert (
        rows(filled.read(f"ratings_{verb or 'request'}_outcomes")),
        rows(filled.read("ratings")),
    ) == expected
    if verb == "update" or both_plans == "small":
        assert not re.search("Python|Arrow|Pandas", "".join(plans))


@pytest.mark.parametrize("deletes", [0, 1])
def test_versioned_updates_on_hot_key_match_sequential_replay(
    spark, both_plans, deletes
):
    rng, log, version = Random(deletes), [], 5
    ratings = [
        {"doc_id": "hot", "doc_version": version, **dict.fromkeys(RATING_FIELDS, 1)}
    ]
    for seq in range(1500):
        [verb] = rng.choices(replay.VERBS, [5, 5, 10, 10, 200, deletes])
        request = {
            "seq": seq,
            "verb": verb,
            "doc_id": "hot",
            rng.choice(RATING_FIELDS): seq,
        }
        log.append(
            request
            | {
                "expected_version": rng.choice(
                    [version] * 5 + [None, 3, 2**63 - 1, -(2**63)]
                )
            }
        )
        [(_, _, _, version, *_)], _ = apply_sequentially(
            [ratings[0] | {"doc_version": version}] * bool(version), log[-1:]
        )
    history = replay.apply_history(
        spark.createDataFrame(ratings, RATINGS),
        spark.createDataFrame(log[::-1], DOC_REQUESTS),
    )
    assert rows(history) == apply_sequentially(ratings, log)[0]


def test_100k_consecutive_versioned_updates_succeed(spark):
    stored = spark.range(1).selectExpr(
        "'a' AS doc_id", "1L AS doc_version", "0L AS note"
    )
    log_exprs = [
        "id AS seq",
        "'update_versioned' AS verb",
        "'a' AS doc_id",
        "id AS expected_version",
        "id AS note",
    ]
    history = replay.apply_history(
        stored, spark.range(1, 100_001).selectExpr(*log_exprs)
    )
    assert rows(replay.table_after(stored, history)) == [("a", 100_001, 100_000)]


@pytest.mark.parametrize(
    "job, sql",
    [(documents.upsert, UPSERT_DOCS_SQL), (documents.apply_log, REPLAY_REQUESTS_SQL)],
    ids=["upsert", "log"],
)
def test_incremental_log_is_applied_exactly_once_across_restarts(
    spark, odd_dir, requests, filled, job, sql
):
    job(requests.where(F.col("seq") < 300), filled)
    with pytest.raises(Stopped), stopping_at_commit():
        job(requests, filled)
    resumed = Store(spark, filled.root)
    job(requests, resumed)
    assert job(requests, resumed).count() == 0
    assert_matches_sql(resumed.read("ratings"), odd_dir, sql)


@pytest.mark.parametrize("verb", [*replay.VERBS, None])
def test_late_arriving_requests_are_processed_exactly_once(odd, requests, filled, verb):
    batch_jobs = {
        "insert": documents.insert,
        "delete": documents.delete,
        "upsert": documents.upsert,
    }
    job = batch_jobs.get(verb, partial(documents.apply_log, verb=verb))
    keyed_df = requests.dropna(subset="doc_id")
    log = [
        row
        for row in requests_by_seq(odd["doc_requests"], verb)
        if row["doc_id"] is not None
    ]
    early, late = (
        [row for row in log if (row["seq"] % 3 == 0) == is_late]
        for is_late in (False, True)
    )

    job(keyed_df.where("seq % 3 != 0"), filled)
    assert late and rows(job(keyed_df, filled), "seq") == [
        (row["seq"],) for row in late
    ]
    assert (
        documents.apply_log(
            keyed_df.where(F.col("seq").isin([row["seq"] for row in log])), filled
        ).count()
        == 0
    )
    assert (
        rows(filled.read("ratings"))
        == apply_sequentially(odd["ratings"], early + late)[1]
    )


def test_upsert_scans_table_once_and_writes_only_changed_rows(
    odd, odd_dir, requests, filled, scaled_out
):
    with executed_plans() as plans:
        outcomes = documents.upsert(requests, filled)
    assert "".join(plans).count(f"{odd_dir}/ratings.parquet") == 1
    upserts = requests_by_seq(odd["doc_requests"], "upsert")
    assert rows(outcomes.selectExpr("seq", "status = 'invalid'")) == [
        (r["seq"], r["doc_id"] is None) for r in upserts
    ]
    [_, (changes_path, _)] = filled.folders("ratings")
    assert filled.spark.read.parquet(changes_path).count() == len(
        {row["doc_id"] for row in upserts} - {None}
    )


def test_replay_supports_other_schemas(spark):
    stored = spark.createDataFrame(
        [("a", 2, "Old", True)], ["doc_id", "doc_version", "title", "seen"]
    )
    log = [
        (1, "update_versioned", "a", 1, "Stale"),
        (2, "update_versioned", "a", 2, "New"),
        (3, "delete", "a", 0, "x"),
    ]
    requests = spark.createDataFrame(
        log, "seq long, verb string, doc_id string, expected_version long, title string"
    )
    assert rows(replay.apply_history(stored, requests)) == [
        (1, "a", "conflict", 2, "Old", True),
        (2, "a", "updated", 3, "New", True),
        (3, "a", "deleted", None, None, None),
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 7), min_size=1, max_size=12), min_size=1, max_size=5
    )
)
def test_propagated_success_counts_match_sequential_replay(segments):
    summaries, expected, n_successes = [], [], 0
    for segment, leads in enumerate(segments):
        updates = [
            {"doc_id": "a", "life": 1, "segment": segment, "seq": n, "lead": lead}
            for n, lead in enumerate(leads)
        ]
        summaries += replay._summarize_segment(
            pa.Table.from_pylist(updates)
        ).to_batches()
        expected.append(n_successes)
        for lead in leads:
            n_successes += lead == n_successes
    assert (
        pa.Table.from_batches(replay._propagate_success_counts(summaries))[
            "won_before"
        ].to_pylist()
        == expected
    )
