"""Batch lookups, inserts, deletes and upserts on a keyed, versioned table.

A document table has a unique `doc_id`, a `doc_version` and arbitrary fields. Requests are applied in
order of their unique `seq`, and a null field in a request means "not provided". Each operator handles
one request type and aggregates the requests per id, so a hot key adds no extra cost.
See the `replay` module for requests whose outcome depends on the running version.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.text import generate_doc_id
from tastemill.operators.joins import broadcast_if_small, salted_join
from tastemill.session import checkpoint

KEY = ["doc_id"]


def field_names(documents: DataFrame) -> list[str]:
    return [name for name in documents.columns if name not in ("doc_id", "doc_version")]


def add_missing_fields(requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Add a typed null column for each document field missing from the request schema."""
    missing_fields = [
        documents.schema[name]
        for name in field_names(documents)
        if name not in requests.columns
    ]
    return requests.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
    )


def filter_requested_documents(documents: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the documents referenced by any request. Small batches are broadcast to avoid shuffling the table."""
    return documents.join(
        broadcast_if_small(requests.select(KEY).dropna().distinct()), KEY, "left_semi"
    )


def exclude_documents(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose id is not in `ids`, which is assumed to be deduplicated."""
    return documents.join(broadcast_if_small(ids.select(KEY)), KEY, "left_anti")


def lookup_documents(documents: DataFrame, requests: DataFrame) -> DataFrame:
    """Return a `found` flag and the document's version and fields for each request."""
    request_keys = requests.select("seq", "doc_id")
    joined = salted_join(
        request_keys, filter_requested_documents(documents, request_keys), KEY, "left"
    )
    found = F.col("doc_version").isNotNull().alias("found")
    return joined.select("seq", "doc_id", found, "doc_version", *field_names(documents))


def insert_outcomes(documents: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each insert's status (`created` or `exists`) and the resulting document for its id.

    Requests without an id get a generated one. If several insert the same new id, the lowest `seq` creates it.
    """
    fields = field_names(documents)
    inserts = add_missing_fields(requests, documents).withColumn(
        "doc_version", F.lit(1).cast("bigint")
    )
    payload = F.struct("doc_version", *fields)

    with_id = inserts.filter(F.col("doc_id").isNotNull())
    first_inserts = with_id.groupBy(KEY).agg(
        F.min("seq").alias("first_seq"), F.min_by(payload, "seq").alias("new")
    )
    stored = filter_requested_documents(documents, with_id).select(
        "doc_id", payload.alias("stored")
    )
    resolved_docs = first_inserts.join(stored, KEY, "left").select(
        "doc_id",
        F.when(F.col("stored").isNull(), F.col("first_seq")).alias("created_by"),
        F.coalesce("stored", "new").alias("holder"),
    )
    status = F.when(F.col("seq") == F.col("created_by"), "created").otherwise("exists")
    outcomes = salted_join(with_id.select("seq", "doc_id"), resolved_docs, KEY)
    with_generated_id = inserts.filter(F.col("doc_id").isNull()).withColumn(
        "doc_id", generate_doc_id(F.col("seq"))
    )
    return outcomes.select(
        "seq", status.alias("status"), "doc_id", "holder.*"
    ).unionByName(
        with_generated_id.select(
            "seq", F.lit("created").alias("status"), "doc_id", "doc_version", *fields
        )
    )


def delete_outcomes(documents: DataFrame, requests: DataFrame) -> DataFrame:
    """Return `deleted` and the deleted version for the first request on each existing id, otherwise `missing`."""
    request_keys = requests.select("seq", "doc_id")
    first_deletes = request_keys.dropna().groupBy(KEY).agg(F.min("seq").alias("seq"))
    deleted = documents.join(broadcast_if_small(first_deletes), KEY)
    deleted = deleted.select("seq", F.col("doc_version").alias("deleted_version"))
    status = F.when(F.col("deleted_version").isNotNull(), "deleted").otherwise(
        "missing"
    )
    return request_keys.join(deleted, "seq", "left").select(
        "seq", "doc_id", status.alias("status"), "deleted_version"
    )


def aggregate_patches(requests: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Build one patch per id with the latest non-null value of each field, `n_changes` and `first_seq`.

    The result does not depend on arrival order, so this also works as a streaming aggregation.
    """
    latest_values = [
        F.max_by(name, F.when(F.col(name).isNotNull(), F.col("seq"))).alias(name)
        for name in fields
    ]
    by_id = requests.filter(F.col("doc_id").isNotNull()).groupBy(KEY)
    return by_id.agg(
        F.count("*").alias("n_changes"), F.min("seq").alias("first_seq"), *latest_values
    )


def apply_patches(documents: DataFrame, patches: DataFrame) -> DataFrame:
    """Return only the patched documents. Missing ones are created, with `created_by` set to their first `seq`."""
    fields = field_names(documents)
    stored = filter_requested_documents(documents, patches).select(
        "doc_id", F.struct("doc_version", *fields).alias("stored")
    )
    return (
        add_missing_fields(patches, documents)
        .join(stored, KEY, "left")
        .select(
            "doc_id",
            (F.coalesce("stored.doc_version", F.lit(0)) + F.col("n_changes")).alias(
                "doc_version"
            ),
            *(F.coalesce(name, f"stored.{name}").alias(name) for name in fields),
            F.when(F.col("stored").isNull(), F.col("first_seq")).alias("created_by"),
        )
    )


def upsert(documents: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the upserted documents and each request's status (`created`, `updated` or `invalid`)."""
    patched = checkpoint(
        apply_patches(documents, aggregate_patches(requests, field_names(documents)))
    )
    inserts = patched.select(
        F.col("created_by").alias("seq"), F.lit("created").alias("status")
    ).dropna()
    status = F.when(F.col("doc_id").isNull(), "invalid").otherwise(
        F.coalesce("status", F.lit("updated"))
    )
    outcomes = (
        requests.select("seq", "doc_id")
        .join(inserts, "seq", "left")
        .withColumn("status", status)
    )
    return patched.drop("created_by"), outcomes
