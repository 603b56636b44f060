"""Serialization between typed rows and JSON documents.

The `decode_*` functions accept unvalidated input and never fail on a malformed document. Each returns
one row per document of its type, with a `status` and, unless the status is `ok`, the original `doc_json`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tastemill.functions.jsonvalues import (
    has_value,
    is_true,
    json_integer,
    json_kind,
    parse_json_members,
    json_string,
)
from tastemill.functions.text import split_comma_list, to_integer
from tastemill.schemas import (
    DECLARED_MAPPING,
    DOCUMENT_FIELDS,
    DOCUMENT_TABLES,
    GENRES,
    RATINGS,
)


def to_document(doc_type: str, with_id: bool = False) -> Column:
    """Serialize the current row as a JSON document of the given type, including null fields.

    `with_id` wraps it as `{"_id": doc_id, "_source": document}`.
    """
    fields = ", ".join(
        f"{column} AS `{field}`" for field, column in DOCUMENT_FIELDS[doc_type].items()
    )
    document = (
        f"struct(doc_id AS _id, struct({fields}) AS _source)"
        if with_id
        else f"struct({fields})"
    )
    return F.to_json(F.expr(document), {"ignoreNullFields": "false"})


def from_documents(lines: DataFrame, doc_type: str, with_id: bool = False) -> DataFrame:
    """Parse `to_document` output in the `value` column back into rows. Malformed JSON fails the job."""
    field_to_column = DOCUMENT_FIELDS[doc_type]
    table_schema = DOCUMENT_TABLES[doc_type]
    schema = StructType(
        [
            StructField(field, table_schema[column].dataType)
            for field, column in field_to_column.items()
        ]
    )
    paths = {column: field for field, column in field_to_column.items()}
    if with_id:
        schema = StructType().add("_id", "string").add("_source", schema)
        paths = {"doc_id": "_id"} | {
            column: f"_source.{field}" for column, field in paths.items()
        }
    parsed = lines.select(
        F.from_json("value", schema, {"mode": "FAILFAST"}).alias("document")
    )
    return parsed.select(
        [F.col(f"document.{path}").alias(column) for column, path in paths.items()]
    )


def decode_ratings(documents: DataFrame) -> DataFrame:
    """Decode rating documents. A field with a non-integer value becomes null and sets the status to `bad_field`."""
    fields = F.col("members")
    raw_values = {
        column: fields[field] for field, column in DOCUMENT_FIELDS["Rating"].items()
    }
    raw_values["itemid"] = F.when(
        has_value(fields["itemid"]), fields["itemid"]
    ).otherwise(fields["movieid"])
    typed_columns = {
        name: json_integer(value, RATINGS[name].dataType.simpleString())
        for name, value in raw_values.items()
    }
    cast_failed = F.greatest(
        *(has_value(value) & F.col(name).isNull() for name, value in raw_values.items())
    )
    return _with_decode_status(
        documents, "Rating", typed_columns, has_bad_field=cast_failed
    )


def decode_items(documents: DataFrame) -> DataFrame:
    """Decode item documents. `genres` lists the genres whose flag is JSON `true`, in alphabetical order."""
    fields = F.col("members")
    typed_columns = {
        "itemid": json_integer(fields["itemid"]),
        "title": json_string(fields["name"]),
        "ts": json_integer(fields["timestamp"]),
        "genres": F.filter(F.lit(sorted(GENRES)), lambda genre: is_true(fields[genre])),
    }
    return _with_decode_status(documents, "Item", typed_columns)


def decode_users(documents: DataFrame) -> DataFrame:
    """Decode user documents. `itemids` may be `stored_as` an array or a comma-separated string; non-integers are skipped."""
    fields = F.col("members")
    raw_itemids = fields["itemids"]
    kind = json_kind(fields["itemids"])
    from_array = F.transform(
        raw_itemids.cast("array<variant>"), lambda entry: json_integer(entry)
    )
    from_string = F.transform(
        split_comma_list(raw_itemids.cast("string")), lambda entry: to_integer(entry)
    )
    typed_columns = {
        "userid": json_integer(fields["userid"]),
        "stored_as": F.when(kind.isin("array", "string"), kind).otherwise("none"),
        "itemids": F.array_compact(
            F.when(kind == "array", from_array).when(kind == "string", from_string)
        ),
    }
    return _with_decode_status(documents, "User", typed_columns)


def has_genre(genre: str, excluded_genre: str | None = None) -> Column:
    """Return a predicate matching raw item documents flagged with `genre` and not with `excluded_genre`."""

    def matches(fields: Column) -> Column:
        return is_true(fields[genre]) & (
            ~is_true(fields[excluded_genre]) if excluded_genre else True
        )

    # Prefilter with a regex to skip most JSON parsing. Any backslash passes, as the flag name may contain escapes.
    doc_json = F.col("doc_json")
    may_match = (F.col("doc_type") == "Item") & doc_json.rlike(
        rf'"\Q{genre}\E"\s*:\s*true|\\'
    )
    return may_match & F.exists(F.array(parse_json_members(doc_json)), matches)


def mapping_drift(
    documents: DataFrame, mapping: dict[str, dict[str, str]] = DECLARED_MAPPING
) -> DataFrame:
    """Report schema drift: count documents by type, top-level field and JSON kind, and validate each against `mapping`."""
    exploded = documents.select(
        "doc_type",
        F.explode(parse_json_members(F.col("doc_json"))).alias("field_name", "value"),
    )
    grouped = exploded.groupBy(
        "doc_type", "field_name", json_kind(F.col("value")).alias("json_kind")
    )
    declared_kind = F.lit(None).cast("string")
    for doc_type, fields in mapping.items():
        for name, kind in fields.items():
            is_field = (F.col("doc_type") == doc_type) & (F.col("field_name") == name)
            declared_kind = F.when(is_field, kind).otherwise(declared_kind)
    drift_status = (
        F.when(declared_kind.isNull(), "undeclared")
        .when(
            (F.col("json_kind") == declared_kind) | (F.col("json_kind") == "null"), "ok"
        )
        .otherwise("wrong_kind")
    )
    return grouped.agg(F.count("*").alias("n_docs")).withColumn("verdict", drift_status)


def _with_decode_status(
    documents: DataFrame,
    doc_type: str,
    typed_columns: dict[str, Column],
    has_bad_field: Column | bool = False,
) -> DataFrame:
    parsed = documents.filter(F.col("doc_type") == doc_type).withColumn(
        "members", parse_json_members(F.col("doc_json"))
    )
    status = (
        F.when(F.col("members").isNull(), "malformed")
        .when(F.lit(has_bad_field), "bad_field")
        .otherwise("ok")
    )
    invalid_doc_json = F.when(F.col("status") != "ok", F.col("doc_json"))
    decoded = parsed.withColumns(typed_columns).withColumn("status", status)
    return decoded.select(
        "doc_id",
        "doc_version",
        "status",
        *typed_columns,
        invalid_doc_json.alias("doc_json"),
    )
