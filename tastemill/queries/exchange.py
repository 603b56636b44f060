"""Queries that export tables as JSON documents and parse JSON exports from a legacy store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.operators import codecs
from tastemill.plans.exchange import export_json, import_json
from tastemill.queries.common import create_empty_store, read_table
from tastemill.schemas import GENRES
from tastemill.session import new_scratch_path

_OBJECTS_CTE = """objects AS (
    SELECT doc_id, doc_type, CASE WHEN json_valid(doc_json) THEN
               CASE WHEN json_type(doc_json) = 'OBJECT' THEN doc_json::JSON END END AS body
    FROM json_docs)"""


def _json_integer_sql(value: str, kind: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match({value} ->> '$', '[+-]?[0-9]+') THEN TRY_CAST({value} ->> '$' AS {kind}) END"


def _json_field_sql(name: str) -> str:
    return f"nullif(json_extract(body, '$.{name}'), 'null')"


def ratings_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each stored rating as a JSON document."""
    documents = export_json(
        read_table(spark, data_dir, "ratings"),
        "Rating",
        new_scratch_path(spark, "export"),
    )
    return documents.select("doc_id", "doc_json")


RATINGS_TO_JSON_SQL = """
SELECT doc_id, json_object(
    'index', idx, 'userid', userid, 'itemid', itemid, 'rating', rating, 'timestamp', ts)::VARCHAR AS doc_json
FROM ratings"""


def items_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each catalog item as a JSON document and return it with its size in UTF-8 bytes."""
    documents = export_json(
        read_table(spark, data_dir, "movies"), "Item", new_scratch_path(spark, "export")
    )
    return documents.select(
        "itemid", "doc_json", F.octet_length("doc_json").alias("n_bytes")
    )


ITEMS_TO_JSON_SQL = f"""
SELECT itemid, json_object('itemid', itemid, 'name', title, 'timestamp', ts,
                           {", ".join(f"'{genre}', is_{genre}" for genre in GENRES)})::VARCHAR AS doc_json,
       strlen(doc_json)::INT AS n_bytes
FROM movies"""


def users_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each stored user list as a JSON document."""
    documents = export_json(
        read_table(spark, data_dir, "user_lists"),
        "User",
        new_scratch_path(spark, "export"),
    )
    return documents.select("doc_id", "doc_json")


USERS_TO_JSON_SQL = """
SELECT doc_id, json_object('userid', userid, 'itemids', itemids)::VARCHAR AS doc_json FROM user_lists"""


def json_to_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each exported rating document into a typed row with a parse status."""
    return import_json(
        read_table(spark, data_dir, "json_docs"), "Rating", create_empty_store(spark)
    )


JSON_TO_RATINGS_SQL = f"""
WITH {_OBJECTS_CTE},
members AS (
    SELECT doc_id, body, [{_json_field_sql("index")}, {_json_field_sql("userid")}, coalesce({_json_field_sql("itemid")}, {_json_field_sql("movieid")}),
                          {_json_field_sql("rating")}, {_json_field_sql("timestamp")}] AS given
    FROM objects WHERE doc_type = 'Rating'),
typed AS (
    SELECT *, {_json_integer_sql("given[1]")} AS idx, {_json_integer_sql("given[2]")} AS userid, {_json_integer_sql("given[3]")} AS itemid,
           {_json_integer_sql("given[4]", "INT")} AS rating, {_json_integer_sql("given[5]")} AS ts
    FROM members)
SELECT doc_id,
       CASE WHEN body IS NULL THEN 'malformed'
            WHEN list_count(given) > list_count([idx, userid, itemid, rating, ts]) THEN 'bad_field'
            ELSE 'ok' END AS status,
       idx, userid, itemid, rating, ts
FROM typed"""


def json_to_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse item documents into typed rows, dropping malformed documents."""
    items = import_json(
        read_table(spark, data_dir, "json_docs"), "Item", create_empty_store(spark)
    )
    return items.filter(F.col("status") == "ok").drop("status")


JSON_TO_ITEMS_SQL = f"""
WITH {_OBJECTS_CTE}
SELECT doc_id, {_json_integer_sql(_json_field_sql("itemid"))} AS itemid,
       CASE WHEN json_type(body, '$.name') = 'VARCHAR' THEN body ->> '$.name' END AS title,
       {_json_integer_sql(_json_field_sql("timestamp"))} AS ts,
       [genre FOR genre IN {sorted(GENRES)} IF json_extract(body, '$.' || genre)::VARCHAR = 'true'] AS genres
FROM objects WHERE doc_type = 'Item' AND body IS NOT NULL"""


def json_to_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse user documents into typed item ID lists, dropping malformed documents."""
    users = import_json(
        read_table(spark, data_dir, "json_docs"), "User", create_empty_store(spark)
    )
    return users.filter(F.col("status") == "ok").drop("status")


JSON_TO_USERS_SQL = f"""
WITH {_OBJECTS_CTE}
SELECT doc_id, {_json_integer_sql(_json_field_sql("userid"))} AS userid,
       CASE json_type(body, '$.itemids') WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
            ELSE 'none' END AS stored_as,
       list_filter([{_json_integer_sql("entry")} FOR entry IN CASE stored_as
           WHEN 'array' THEN json_extract(body, '$.itemids[*]')
           WHEN 'string' THEN [to_json(trim(e, ' ')) FOR e IN string_split(body ->> '$.itemids', ',')] END
       ], lambda id: id IS NOT NULL) AS itemids
FROM objects WHERE doc_type = 'User' AND body IS NOT NULL"""


def mapping_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift between the exported documents' fields and the declared mapping."""
    return codecs.mapping_drift(read_table(spark, data_dir, "json_docs"))


MAPPING_DRIFT_SQL = f"""
WITH {_OBJECTS_CTE},
declared (doc_type, field_name, kind) AS (
    SELECT 'Rating', unnest(['index', 'userid', 'movieid', 'rating', 'timestamp']), 'number'
    UNION ALL VALUES ('User', 'userid', 'number'), ('User', 'movieid', 'string')),
seen AS (
    SELECT doc_type, member.key AS field_name,
           CASE WHEN member.type = 'VARCHAR' THEN 'string'
                WHEN member.type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(member.type)
                ELSE 'number' END AS json_kind,
           count(*) AS n_docs
    FROM objects, json_each(body) member GROUP BY ALL)
SELECT seen.*, CASE WHEN kind IS NULL THEN 'undeclared'
                    WHEN json_kind IN (kind, 'null') THEN 'ok' ELSE 'wrong_kind' END AS verdict
FROM seen LEFT JOIN declared USING (doc_type, field_name)"""
