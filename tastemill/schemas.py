"""Schema definitions for tables and JSON documents."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The genres, in the order of the flags in item files and item documents.
GENRES = (
    "unknown action adventure animation children comedy crime documentary drama fantasy "
    "filmnoir horror musical mystery romance scifi thriller war western"
).split()
GENRE_FLAGS = [f"is_{genre}" for genre in GENRES]

_INT = IntegerType()
_LONG = LongType()
_TEXT = StringType()
_TIME = TimestampType()


def _build_schema(*required: str, **columns: DataType) -> StructType:
    return StructType(
        [
            StructField(name, data_type, name not in required)
            for name, data_type in columns.items()
        ]
    )


_RATING_TYPES = {"userid": _LONG, "itemid": _LONG, "rating": _INT, "ts": _LONG}
RATING_FIELDS = ["idx", *_RATING_TYPES]

RATINGS = _build_schema(
    "doc_id", "doc_version", doc_id=_TEXT, doc_version=_LONG, idx=_LONG, **_RATING_TYPES
)
MOVIES = _build_schema(
    "itemid",
    itemid=_LONG,
    title=_TEXT,
    ts=_LONG,
    **dict.fromkeys(GENRE_FLAGS, BooleanType()),
)
USER_LISTS = _build_schema(
    "doc_id", "written_at", doc_id=_TEXT, userid=_LONG, itemids=_TEXT, written_at=_TIME
)
USER_FACTORS = _build_schema(
    "userid", "features", userid=_LONG, features=ArrayType(FloatType())
)
ITEM_FACTORS = _build_schema(
    "itemid", "features", itemid=_LONG, features=ArrayType(FloatType())
)
LINES = _build_schema(
    "file_name",
    "byte_offset",
    "line_text",
    file_name=_TEXT,
    byte_offset=_LONG,
    line_text=_TEXT,
)
RATING_FEED = _build_schema(
    "event_id", "received_at", event_id=_LONG, **_RATING_TYPES, received_at=_TIME
)
DOC_REQUESTS = _build_schema(
    "seq",
    "verb",
    seq=_LONG,
    verb=_TEXT,
    doc_id=_TEXT,
    expected_version=_LONG,
    idx=_LONG,
    **_RATING_TYPES,
)
JSON_DOCS = _build_schema(
    "doc_id",
    "doc_type",
    "doc_version",
    doc_id=_TEXT,
    doc_type=_TEXT,
    doc_version=_LONG,
    doc_json=_TEXT,
)
SCORE_REQUESTS = _build_schema(
    "request_id", request_id=_LONG, userid=_LONG, itemid=_LONG
)
SAVED_SEARCHES = _build_schema(
    "search_id",
    search_id=_LONG,
    userid=_LONG,
    itemid=_LONG,
    min_rating=_INT,
    max_rating=_INT,
    min_ts=_LONG,
    max_ts=_LONG,
)
PROMOTIONS = _build_schema(
    n_train=_LONG,
    n_compared=_LONG,
    **dict.fromkeys(["new_rmse", "saved_rmse", "baseline_rmse"], DoubleType()),
    promoted=BooleanType(),
)

# Input table schemas, keyed by the table's name in the data directory.
TABLES = {
    "ratings": RATINGS,
    "movies": MOVIES,
    "user_lists": USER_LISTS,
    "user_factors": USER_FACTORS,
    "item_factors": ITEM_FACTORS,
    "rating_lines": LINES,
    "item_lines": LINES,
    "rating_feed": RATING_FEED,
    "doc_requests": DOC_REQUESTS,
    "json_docs": JSON_DOCS,
    "score_requests": SCORE_REQUESTS,
    "saved_searches": SAVED_SEARCHES,
}

# Ordered mapping of JSON field names to column names for each document type.
DOCUMENT_FIELDS = {
    "Rating": {
        "index": "idx",
        "userid": "userid",
        "itemid": "itemid",
        "rating": "rating",
        "timestamp": "ts",
    },
    "Item": {
        "itemid": "itemid",
        "name": "title",
        "timestamp": "ts",
        **dict(zip(GENRES, GENRE_FLAGS)),
    },
    "User": {"userid": "userid", "itemids": "itemids"},
}

# Table schema for each JSON document type.
DOCUMENT_TABLES = {"Rating": RATINGS, "Item": MOVIES, "User": USER_LISTS}

# JSON types declared in the document store's mapping, which still uses "movieid" for the item field.
DECLARED_MAPPING = {
    "Rating": dict.fromkeys(
        ["index", "userid", "movieid", "rating", "timestamp"], "number"
    ),
    "User": {"userid": "number", "movieid": "string"},
}


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns in `schema`, cast to their declared types.

    Columns missing from `df` are filled with nulls. A null in a non-nullable column fails the job.
    """
    existing_columns = set(df.columns)
    select_exprs = []
    for field in schema:
        expr = f"CAST({f'`{field.name}`' if field.name in existing_columns else 'NULL'} AS {field.dataType.simpleString()})"
        if not field.nullable:
            expr = f"coalesce({expr}, raise_error('{field.name} must not be null'))"
        select_exprs.append(f"{expr} AS `{field.name}`")
    return df.selectExpr(*select_exprs)
