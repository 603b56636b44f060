"""Tests for JSON export and import. The malformed documents are synthetic."""

import json

import pytest

from tastemill.operators.codecs import decode_ratings
from tastemill.plans.exchange import export_json, import_json, read_export
from tastemill.queries.common import read_table
from tastemill.schemas import JSON_DOCS
from tests.support import Stopped, rows, stopping_at_commit


@pytest.mark.parametrize(
    "doc_type, name",
    [("Rating", "ratings"), ("Item", "movies"), ("User", "user_lists")],
)
def test_text_reader_sees_only_last_committed_export(
    spark, odd_dir, tmp_path, doc_type, name
):
    original = read_table(spark, odd_dir, name)
    export_json(original.limit(5), doc_type, str(tmp_path))
    export_json(original, doc_type, str(tmp_path))
    with pytest.raises(Stopped), stopping_at_commit():
        export_json(original.limit(1), doc_type, str(tmp_path))
    restored = read_export(spark.read.text(str(tmp_path / doc_type)), doc_type)
    assert rows(restored) == rows(original, *restored.columns)


def test_export_does_not_overwrite_unmanaged_directory(spark, odd_dir, tmp_path):
    (tmp_path / "Item").mkdir()
    (tmp_path / "Item" / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        export_json(read_table(spark, odd_dir, "movies"), "Item", str(tmp_path))
    assert [path.name for path in tmp_path.rglob("*")] == ["Item", "notes.txt"]


def test_exported_files_are_utf8_json_lines(spark, odd, odd_dir, tmp_path):
    export_json(read_table(spark, odd_dir, "movies"), "Item", str(tmp_path))
    lines = [
        line
        for path in tmp_path.glob("Item/part-*")
        for line in path.read_bytes().splitlines()
    ]
    titles = {
        document["itemid"]: document["name"] for document in map(json.loads, lines)
    }
    assert titles == {movie["itemid"]: movie["title"] for movie in odd["movies"]}


def test_read_export_raises_on_malformed_record(spark):
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_export(
            spark.createDataFrame([('{"itemid": 1',)], "value string"), "Item"
        ).collect()


# Valid JSON fields that exceed the limits of Spark's parser.
EXTREME_JSON_FIELDS = {
    "number": f'"x": {"9" * 5000},',
    "array": f'"x": {"[" * 1100}{"]" * 1100},',
    "null": f'"{"x" * 60_000}": null,',
}


@pytest.mark.parametrize(
    "extra", ["", *EXTREME_JSON_FIELDS.values()], ids=["plain", *EXTREME_JSON_FIELDS]
)
def test_only_strict_json_objects_and_integers_are_accepted(spark, extra):
    expected = {
        ' {"rating": -0} ': ("ok", 0),
        '{"rating": "+04"}': ("ok", 4),
        '{"rating": null, "Rating": 2, "a": {"rating": 3}}': ("ok", None),
        '{"rating": 4.0}': ("bad_field", None),
        '{"rating": 4e0}': ("bad_field", None),
        '{"rating": "4 "}': ("bad_field", None),
        '{"rating": true}': ("bad_field", None),
        '{"rating": 2147483648}': ("bad_field", None),
        '{"rating": 4,}': ("malformed", None),
        '{"rating": 04}': ("malformed", None),
        '{"rating": NaN}': ("malformed", None),
        "{'rating': 4}": ("malformed", None),
        '{"rating": 4}{}': ("malformed", None),
        '{"rating": 4},1': ("malformed", None),
        '{"rating": 4}]': ("malformed", None),
        '[{"rating": 4}]': ("malformed", None),
        "null": ("malformed", None),
        f'{{"rating": {"9" * 1200}}}': ("bad_field", None),
    }
    documents = [
        (body, "Rating", 1, body.replace("{", "{" + extra, 1)) for body in expected
    ]
    decoded = decode_ratings(spark.createDataFrame(documents, JSON_DOCS))
    assert {
        body: tuple(result)
        for body, *result in rows(decoded, "doc_id", "status", "rating")
    } == expected


def test_invalid_documents_are_quarantined_with_raw_json(spark, store):
    bodies = {"good": '{"movieid": 3}', "wrong": '{"rating": "many"}', "cut": '{"rat'}
    documents = spark.createDataFrame(
        [(doc_id, "Rating", 1, body) for doc_id, body in bodies.items()], JSON_DOCS
    )
    import_json(documents, "Rating", store)
    assert rows(store.read("decoded_ratings"), "doc_id", "itemid") == [("good", 3)]
    assert rows(store.read("rejected_rating_docs"), "doc_json") == [
        (bodies["cut"],),
        (bodies["wrong"],),
    ]
