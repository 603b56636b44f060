"""Jobs that import JSON documents from, and export them to, a document store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.codecs import (
    decode_items,
    decode_ratings,
    decode_users,
    from_documents,
    to_document,
)
from tastemill.schemas import DOCUMENT_TABLES
from tastemill.session import checkpoint
from tastemill.sources.files import Folder
from tastemill.sources.store import Store

DECODERS = {"Rating": decode_ratings, "Item": decode_items, "User": decode_users}


def export_json(rows: DataFrame, doc_type: str, target: str) -> DataFrame:
    """Write the rows as UTF-8 JSON lines to the directory `<target>/<doc_type>`, overwriting any previous export.

    Ratings and users are written as `{"_id": ..., "_source": document}`; items have no document id and
    are written without the envelope. Returns the rows with `doc_json`.
    """
    with Folder(rows.sparkSession, target).replacing(doc_type) as output_dir:
        rows.select(to_document(doc_type, _has_doc_id(doc_type))).write.text(output_dir)
    return rows.withColumn("doc_json", to_document(doc_type))


def read_export(lines: DataFrame, doc_type: str) -> DataFrame:
    """Parse JSON lines written by `export_json` into typed rows."""
    return from_documents(lines, doc_type, _has_doc_id(doc_type))


def import_json(documents: DataFrame, doc_type: str, store: Store) -> DataFrame:
    """Decode documents of one type into `decoded_<type>s`, and quarantine invalid ones with their raw JSON.

    Returns both valid and rejected documents with their status.
    """
    decoded = checkpoint(DECODERS[doc_type](documents))
    type_name = doc_type.lower()
    is_valid = F.col("status") == "ok"
    with store.commit() as commit:
        commit.replace(
            f"decoded_{type_name}s", decoded.filter(is_valid).drop("status", "doc_json")
        )
        rejected = decoded.filter(~is_valid).select(
            "doc_id", "doc_version", "status", "doc_json"
        )
        commit.replace(f"rejected_{type_name}_docs", rejected)
    return decoded.drop("doc_version", "doc_json")


def _has_doc_id(doc_type: str) -> bool:
    return "doc_id" in DOCUMENT_TABLES[doc_type].names
