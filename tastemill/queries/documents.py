"""Queries that batch-apply pending requests to individual rating documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.operators.documents import lookup_documents
from tastemill.operators.replay import apply_history
from tastemill.plans import documents, tables
from tastemill.queries.common import (
    create_empty_store,
    table_path,
    create_store_with_tables,
    read_table,
)
from tastemill.schemas import RATING_FIELDS, TABLES
from tastemill.session import new_scratch_path
from tastemill.sources.store import Store


def _load_requests_and_store(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Store]:
    return read_table(spark, data_dir, "doc_requests"), create_store_with_tables(
        spark, data_dir, "ratings"
    )


def _format_rating_fields(template: str) -> str:
    return ", ".join(template.format(f=name) for name in RATING_FIELDS)


def _history_cte(condition: str) -> str:
    """Build a recursive `history` CTE that sequentially replays requests that have an ID and match `condition`."""
    return f"""RECURSIVE log AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY seq) AS step
    FROM (SELECT * REPLACE (coalesce(doc_id, CASE WHEN verb = 'insert' THEN 'new:' || seq END) AS doc_id)
          FROM doc_requests)
    WHERE doc_id IS NOT NULL AND {condition}),
history AS (
    SELECT doc_id, 0::BIGINT AS step, NULL::BIGINT AS seq, 'stored' AS status, doc_version, {_format_rating_fields("{f}")}
    FROM (SELECT DISTINCT doc_id FROM log) LEFT JOIN ratings USING (doc_id)
    UNION ALL
    SELECT r.doc_id, r.step, r.seq,
           CASE WHEN h.doc_version IS NULL THEN if(verb IN ('insert', 'upsert'), 'created', 'missing')
                WHEN verb = 'get' THEN 'found'
                WHEN verb = 'insert' THEN 'exists'
                WHEN verb = 'delete' THEN 'deleted'
                WHEN verb <> 'update_versioned' OR expected_version = h.doc_version THEN 'updated'
                ELSE 'conflict' END AS result,
           CASE result WHEN 'created' THEN 1 WHEN 'updated' THEN h.doc_version + 1
                       WHEN 'deleted' THEN NULL ELSE h.doc_version END,
           {_format_rating_fields(_FIELD_AFTER)}
    FROM history h JOIN log r ON r.doc_id = h.doc_id AND r.step = h.step + 1)"""


_FIELD_AFTER = """CASE result WHEN 'created' THEN r.{f} WHEN 'updated' THEN coalesce(r.{f}, h.{f})
                       WHEN 'deleted' THEN NULL ELSE h.{f} END"""
_KNOWN_VERB = (
    "verb IN ('get', 'insert', 'update', 'upsert', 'update_versioned', 'delete')"
)


def lookup_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the document and its version for each `get` request."""
    get_requests = read_table(spark, data_dir, "doc_requests").filter(
        F.col("verb") == "get"
    )
    return lookup_documents(read_table(spark, data_dir, "ratings"), get_requests)


LOOKUP_DOCS_SQL = """
SELECT seq, q.doc_id, d.doc_id IS NOT NULL AS found, d.* EXCLUDE (doc_id)
FROM doc_requests q LEFT JOIN ratings d ON d.doc_id = q.doc_id WHERE verb = 'get'"""


def insert_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each `insert` request and return its status and the resulting document for its ID."""
    return documents.insert(*_load_requests_and_store(spark, data_dir))


def delete_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each `delete` request and return whether the document was deleted or missing."""
    return documents.delete(*_load_requests_and_store(spark, data_dir))


DELETE_DOCS_SQL = """
SELECT seq, doc_id, if(deleted_version IS NULL, 'missing', 'deleted') AS status, deleted_version
FROM (SELECT seq, doc_id, CASE WHEN seq = min(seq) OVER (PARTITION BY doc_id) THEN doc_version END AS deleted_version
      FROM doc_requests LEFT JOIN ratings USING (doc_id) WHERE verb = 'delete')"""


def update_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `update` requests and return the document state after each. Missing documents are not created."""
    return documents.apply_log(
        *_load_requests_and_store(spark, data_dir), verb="update"
    )


UPDATE_DOCS_SQL = f"""
WITH {_history_cte("verb = 'update'")}
SELECT seq, q.doc_id, coalesce(status, 'missing') AS status, doc_version, {_format_rating_fields("h.{f}")}
FROM doc_requests q LEFT JOIN history h USING (seq) WHERE verb = 'update'"""


def update_docs_versioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `update_versioned` requests with optimistic concurrency control and return the status of each."""
    history = documents.apply_log(
        *_load_requests_and_store(spark, data_dir), verb="update_versioned"
    )
    return history.select("seq", "doc_id", "status", "doc_version", "rating")


UPDATE_DOCS_VERSIONED_SQL = f"""
WITH {_history_cte("verb = 'update_versioned'")}
SELECT seq, q.doc_id, coalesce(status, 'missing') AS status, doc_version, h.rating
FROM doc_requests q LEFT JOIN history h USING (seq) WHERE verb = 'update_versioned'"""


def upsert_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `upsert` requests and return the full ratings table."""
    requests, store = _load_requests_and_store(spark, data_dir)
    documents.upsert(requests, store)
    return store.read("ratings")


UPSERTED_DOCS_SQL = f"""
SELECT doc_id, coalesce(d.doc_version, 0) + n AS doc_version, {_format_rating_fields("coalesce(p.{f}, d.{f}) AS {f}")}
FROM (SELECT doc_id, count(*) AS n, {_format_rating_fields("arg_max({f}, seq) FILTER ({f} IS NOT NULL) AS {f}")}
      FROM doc_requests WHERE verb = 'upsert' AND doc_id IS NOT NULL GROUP BY doc_id) p
LEFT JOIN ratings d USING (doc_id)"""

UPSERT_DOCS_SQL = f"""
WITH upserted AS ({UPSERTED_DOCS_SQL})
SELECT * FROM upserted UNION ALL SELECT * FROM ratings ANTI JOIN upserted USING (doc_id)"""


def replay_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay requests of all types and return the full ratings table."""
    requests, store = _load_requests_and_store(spark, data_dir)
    documents.apply_log(requests, store)
    return store.read("ratings")


REPLAY_REQUESTS_SQL = f"""
WITH {_history_cte(_KNOWN_VERB)}
SELECT * EXCLUDE (step, seq, status) FROM history
QUALIFY step = max(step) OVER (PARTITION BY doc_id) AND doc_version IS NOT NULL
UNION ALL SELECT * FROM ratings ANTI JOIN log USING (doc_id)"""


def replay_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all requests in order as a dry run and return the result of each."""
    history = apply_history(
        read_table(spark, data_dir, "ratings"),
        read_table(spark, data_dir, "doc_requests"),
    )
    return history.select("seq", "status", "doc_version", "rating")


REPLAY_OUTCOMES_SQL = f"""
WITH {_history_cte(_KNOWN_VERB)}
SELECT seq, coalesce(status, 'invalid') AS status, doc_version, h.rating
FROM doc_requests LEFT JOIN history h USING (seq)"""


def publish_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the tables to the same paths before and after applying `delete` requests, then read the output back."""
    store = create_empty_store(spark)
    target = new_scratch_path(spark, "published")
    with store.commit() as commit:
        for doc_type, name in {"Rating": "ratings", "User": "user_lists"}.items():
            commit.create(doc_type, TABLES[name], adopt=table_path(data_dir, name))
    tables.publish(store, target)
    documents.delete(read_table(spark, data_dir, "doc_requests"), store, "Rating")
    tables.publish(store, target, ["Rating", "User"])
    ratings, users = (
        spark.read.parquet(f"{target}/{doc_type}").select(
            F.lit(doc_type).alias("doc_type"), "*"
        )
        for doc_type in ("Rating", "User")
    )
    return ratings.unionByName(users, allowMissingColumns=True)


PUBLISH_STORE_JOB_SQL = """
SELECT 'Rating' AS doc_type, * FROM ratings ANTI JOIN (FROM doc_requests WHERE verb = 'delete') USING (doc_id)
UNION ALL BY NAME SELECT 'User' AS doc_type, * FROM user_lists"""
