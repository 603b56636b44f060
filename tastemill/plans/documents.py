"""Jobs that apply a request log to a document table in the store.

Each job atomically commits the updated table, the request outcomes and the last applied `seq`, and returns
the outcomes of this run. The jobs are idempotent: a request with an outcome from any of them is skipped.
A late request, arriving after a higher `seq` was applied, is applied to the table's current state.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators import documents as batches
from tastemill.operators.replay import VERBS, apply_history, table_after
from tastemill.session import stage_as_parquet
from tastemill.sources.store import Commit, Store


def insert(requests: DataFrame, store: Store, table: str = "ratings") -> DataFrame:
    """Apply the `insert` requests without rewriting existing documents."""
    with _pending_requests_commit(requests, store, table, "insert") as (
        pending,
        commit,
    ):
        outcomes = commit.append(
            _outcomes_table_name(table, "insert"),
            batches.insert_outcomes(store.read(table), pending),
        )
        commit.append(table, outcomes.filter(F.col("status") == "created"))
    return outcomes


def delete(requests: DataFrame, store: Store, table: str = "ratings") -> DataFrame:
    """Apply the `delete` requests."""
    documents = store.read(table)
    with _pending_requests_commit(requests, store, table, "delete") as (
        pending,
        commit,
    ):
        outcomes = commit.append(
            _outcomes_table_name(table, "delete"),
            batches.delete_outcomes(documents, pending),
        )
        remaining = batches.exclude_documents(
            documents, outcomes.filter(F.col("status") == "deleted")
        )
        commit.replace(table, remaining, store.schema(table))
    return outcomes


def upsert(requests: DataFrame, store: Store, table: str = "ratings") -> DataFrame:
    """Apply the `upsert` requests. The table is scanned once, and only the merged documents are written."""
    with _pending_requests_commit(requests, store, table, "upsert") as (
        pending,
        commit,
    ):
        merged, outcomes = batches.upsert(store.read(table), pending)
        commit.upsert(table, merged, batches.KEY)
        return commit.append(_outcomes_table_name(table, "upsert"), outcomes)


def apply_log(
    requests: DataFrame, store: Store, table: str = "ratings", verb: str | None = None
) -> DataFrame:
    """Replay requests in order, optionally filtered by `verb`. Each applies to the result of the previous ones.

    A request without its required id gets status `invalid` in a mixed log, or `missing` in a single-verb batch.
    """
    if verb not in (None, *VERBS):
        raise ValueError(f"the verb must be one of {', '.join(VERBS)}")
    documents = store.read(table)
    with _pending_requests_commit(requests, store, table, verb) as (pending, commit):
        history = commit.append(
            _outcomes_table_name(table, verb),
            apply_history(documents, pending, "missing" if verb else "invalid"),
        )
        commit.replace(table, table_after(documents, history), store.schema(table))
    return history


def _outcomes_table_name(table: str, verb: str | None) -> str:
    return f"{table}_{verb or 'request'}_outcomes"


@contextmanager
def _pending_requests_commit(
    requests: DataFrame, store: Store, table: str, verb: str | None
) -> Iterator[tuple[DataFrame, Commit]]:
    """Yield the unprocessed requests and a commit for their outcomes, then advance the `seq` watermark."""
    watermark_key = f"{table}.last_seq"
    pending = requests.filter(F.col("verb") == verb) if verb else requests
    (first_seq, last_seq), watermark = pending.agg(
        F.min("seq"), F.max("seq")
    ).first(), store.mark(watermark_key)
    outcome_tables = [
        name
        for request_verb in (None, *VERBS)
        if (name := _outcomes_table_name(table, request_verb)) in store
    ]
    if (
        outcome_tables
        and first_seq is not None
        and (watermark is None or first_seq <= watermark)
    ):
        processed = reduce(
            DataFrame.union, (store.read(name).select("seq") for name in outcome_tables)
        )
        pending = stage_as_parquet(
            pending.join(
                processed.filter(F.col("seq") >= first_seq), "seq", "left_anti"
            )
        )
    with store.commit() as commit:
        yield pending, commit
        commit.mark(
            watermark_key,
            max(
                (seq for seq in (watermark, last_seq) if seq is not None), default=None
            ),
        )
