"""Tests for text file ingestion. All file contents, including malformed lines, are synthetic."""

import gzip

import pytest

from tastemill.operators.parsing import parse_items, parse_ratings
from tastemill.plans import loading, tables
from tastemill.queries.common import read_table
from tastemill.schemas import GENRES, USER_LISTS
from tastemill.settings import BROADCAST_BLOCKS, GROUP_FILES
from tastemill.sources.store import Store
from tastemill.sources.text import LineTable, TextFiles
from tests.support import Stopped, configured, physical_plan, rows, stopping_at_commit

FLAGS = "|1" + "|0" * (len(GENRES) - 1)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "in box").mkdir()
    return tmp_path / "in box"


@pytest.fixture
def files(spark, inbox):
    return TextFiles(spark, str(inbox))


def test_parse_ratings_reports_first_validation_error(spark):
    reasons = {
        "1\t10  +5 -0042 extra 1.5": None,
        "1 2 3 4\x0b": None,
        "": "blank",
        "\t \x0c": "blank",
        " 1 2": "leading_space",
        "x y z ": "too_few_tokens",
        "1\N{NO-BREAK SPACE}2 3 4": "too_few_tokens",
        "1 2 3.0 4": "not_integer",
        "1 2 3 45x": "not_integer",
        "99999999999 2 3 +": "not_integer",
        "1 2147483648 3 4": "out_of_range",
        "1 2 3 -9223372036854775809": "out_of_range",
    }
    lines = spark.createDataFrame(
        [(text, text) for text in reasons], "original string, line_text string"
    )
    parsed = parse_ratings(lines)
    assert dict(rows(parsed, "original", "reason")) == reasons
    assert rows(
        parsed.filter("reason IS NULL"), "userid", "itemid", "rating", "ts"
    ) == [(1, 2, 3, 4), (1, 10, 5, -42)]


def test_parse_items_supports_custom_delimiter(spark):
    lines = spark.createDataFrame(
        [("7\ta|b\t-1" + FLAGS.replace("|", "\t"),)], "line_text string"
    )
    assert rows(
        parse_items(lines, "\t"), "itemid", "title", "is_unknown", "reason"
    ) == [(7, "a|b", True, None)]


def test_lines_are_numbered_across_blocks_and_files(spark, inbox, files, store):
    def make_lines(first, last):
        return "".join(
            f"1 2 3 {number}\n" if number % 97 else "bad\n"
            for number in range(first, last + 1)
        )

    (inbox / "A 100%+.txt").write_text(make_lines(1, 5000))
    (inbox / "a.txt.gz").write_bytes(gzip.compress(make_lines(5001, 5100).encode()))
    (inbox / "b.txt").write_text(make_lines(5101, 9000).replace("\n", "\r\n").rstrip())
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "9000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        ratings = loading.import_ratings(files, store)

    assert rows(ratings, "idx", "ts") == [
        (number, number) for number in range(1, 9001) if number % 97
    ]
    assert ratings.select("doc_id").distinct().count() == ratings.count()
    assert rows(store.read("loaded_files")) == [
        ("A 100%+.txt", 5000, 51),
        ("a.txt.gz", 100, 1),
        ("b.txt", 3900, 40),
    ]
    assert ("a.txt.gz", 44, "too_few_tokens", "bad") in rows(
        store.read("rejected_rating_lines")
    )


@pytest.mark.parametrize("too_many", [False, True])
def test_lines_are_shuffled_only_above_broadcast_block_limit(
    spark, inbox, files, scaled_out, too_many
):
    (inbox / "a.txt").write_text(
        "".join(f"1 2 3 {number}\n" for number in range(1, 2001))
    )
    conf = {"spark.sql.files.maxPartitionBytes": "300"} | (
        {BROADCAST_BLOCKS.key: "50"} if too_many else {}
    )
    with configured(spark, conf):
        lines = files.scan(parse_ratings, across_files=True).lines
    assert ("Exchange hashpartitioning" in physical_plan(lines)) == too_many
    assert rows(lines, "idx", "line_no", "ts") == [
        (number,) * 3 for number in range(1, 2001)
    ]


def test_hidden_and_incomplete_files_are_skipped_and_reported(
    inbox, files, store, capsys
):
    for name in ("a.txt", "_late.txt", "b._COPYING_"):
        (inbox / name).write_text("1 2 3 4\n")
    assert loading.import_ratings(files, store).count() == 1
    assert (
        "Skipped 2 hidden, unfinished or empty files with 16 bytes"
        in capsys.readouterr().out
    )


def test_append_commits_new_files_in_batches(spark, inbox, files, store):
    for number in range(1, 6):
        (inbox / f"{number}.txt").write_text(f"1 2 3 {number}\n")
    with configured(spark, {GROUP_FILES.key: "2"}):
        with pytest.raises(Stopped), stopping_at_commit(2):
            loading.append_ratings(files, store)
        assert store.read("ratings").count() == 2
        assert rows(loading.append_ratings(files, store), "idx", "ts") == [
            (number, number) for number in range(1, 6)
        ]
    assert store.version == 3


def test_archived_lines_are_numbered_across_blocks(spark):
    lines = [(name, offset, "") for name in "ba" for offset in (2**40, 0, 2**30, 7)]
    source = LineTable(
        spark.createDataFrame(
            lines, "file_name string, byte_offset long, line_text string"
        )
    )
    numbered = source.scan(
        lambda df: df.selectExpr("*", "byte_offset AS at"), across_files=True
    ).lines
    expected = [
        (name, offset, n % 4 + 1, n + 1)
        for n, (name, offset, _) in enumerate(sorted(lines))
    ]
    assert rows(numbered, "file_name", "at", "line_no", "idx") == expected


def test_reimport_overwrites_previous_import(spark, inbox, store, capsys):
    (inbox / "one.txt").write_text("1 2 3 4\n1 2 3 4\n")
    for _ in range(2):
        ratings = loading.import_ratings(
            TextFiles(spark, str(inbox / "one.txt")), store
        )
    assert rows(ratings, "idx", "file_name") == [(1, "one.txt"), (2, "one.txt")]
    assert store.schema("user_lists") == USER_LISTS
    assert "Imported 2 ratings and rejected 0 lines in" in capsys.readouterr().out


def test_fail_fast_reports_invalid_line_and_leaves_store_unchanged(inbox, files, store):
    (inbox / "a.txt").write_text("1 2 3 4\n")
    loading.import_ratings(files, store, fail_fast=True)
    (inbox / "b.txt").write_text("5 6 1 8\n5 6\n")
    with pytest.raises(Exception, match="b.txt line 2: too_few_tokens"):
        loading.import_ratings(files, store, fail_fast=True)
    assert rows(Store(store.spark, store.root).read("ratings"), "userid") == [(1,)]


def test_append_loads_each_file_exactly_once_across_restarts(
    spark, inbox, files, store
):
    tables.recreate(
        store,
        spark.createDataFrame(
            [("old", 2, 40)], "doc_id string, doc_version long, idx long"
        ),
    )
    (inbox / "a [1] 5%.txt").write_text("1 1 1 1\nbad\n")
    loading.append_ratings(files, store)
    (inbox / "b {x} é+.txt").write_text("2 2 2 2\n")
    with pytest.raises(Stopped), stopping_at_commit():
        loading.append_ratings(files, store)
    for _ in range(2):
        ratings = loading.append_ratings(files, Store(spark, store.root))
        assert rows(ratings, "idx", "file_name") == [
            (40, None),
            (41, "a [1] 5%.txt"),
            (43, "b {x} é+.txt"),
        ]


def test_invalid_line_fails_only_its_own_file(inbox, files, store):
    (inbox / "bad.txt").write_text("1 1 5 1\n\n1 2 5 1\nx\n")
    (inbox / "good.txt").write_text("2 1 4 1\n2 1 4 1\n")
    report = loading.import_whole_files(files, store)
    assert rows(report) == [
        ("bad.txt", 4, "failed", 2, 0, 0),
        ("good.txt", 2, "loaded", None, 2, 8),
    ]
    assert rows(store.read("ratings"), "userid") == [(2,), (2,)]


def test_import_items_preserves_titles_verbatim(inbox, files, store):
    (inbox / "items.txt").write_text(
        f'id|title\n1| "日本語" |5{FLAGS}\n2||-5{FLAGS}\n', encoding="utf-8"
    )
    items = loading.import_items(files, store)
    assert rows(items, "line_no", "title") == [(2, ' "日本語" '), (3, "")]
    assert rows(items, "is_unknown", "is_war") == [(True, False)] * 2
    assert rows(store.read("rejected_item_lines")) == [
        ("items.txt", 1, "field_count", "id|title")
    ]


def test_merge_catalog_is_idempotent(spark, odd_dir, store):
    tables.adopt(f"{odd_dir}/movies.parquet", store, "movies")
    source = LineTable(read_table(spark, odd_dir, "item_lines"))
    loading.merge_catalog(source, store)
    catalog = rows(store.read("movies"))
    assert set(rows(loading.merge_catalog(source, store), "outcome")) == {
        ("unchanged",)
    }
    assert rows(store.read("movies")) == catalog


def test_merge_feed_is_idempotent(spark, odd_dir, store):
    feed = read_table(spark, odd_dir, "rating_feed")
    merged = loading.merge_feed(read_table(spark, odd_dir, "ratings"), feed, store)
    assert store.read("rejected_ratings").count() > 0
    assert rows(loading.merge_feed(merged, feed, store).drop("outcome")) == rows(
        merged.drop("outcome")
    )


def test_renumber_writes_contiguous_index(odd, odd_dir, store):
    tables.adopt(f"{odd_dir}/ratings.parquet", store, "ratings")
    loading.renumber(store)
    assert rows(store.read("ratings"), "idx") == [
        (n + 1,) for n in range(len(odd["ratings"]))
    ]
