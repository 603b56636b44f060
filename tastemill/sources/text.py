"""Read text files as lines with line numbers.

Spark reads a large file as many blocks in parallel. A line number is the line's position in its block plus
the line count of all earlier blocks, so only per-block offsets are shuffled and broadcast, never the lines.

A file is identified by its path relative to the input directory. A file too large for a single writer may
arrive as a `file_name=<name>` directory of part files, which are read as one file in name order. The name is
percent-encoded, and may end with an encoded slash in case it is empty or would be treated as hidden.

Like Spark, this skips in-progress files, whose names start with `_` or `.` or end in `._COPYING_`.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemill.operators.ordering import with_prefix_sum
from tastemill.session import checkpoint
from tastemill.settings import BROADCAST_BLOCKS, GROUP_FILES
from tastemill.sources.files import Folder

# Adds typed columns parsed from `line_text`, preserving row order and the other columns.
Parser = Callable[[DataFrame], DataFrame]

_TABLE_BLOCK_BYTES = 8 * 1024 * 1024
_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


@dataclass(frozen=True)
class Scan:
    """Result of a scan: the parsed `lines` and their source `files` (`file_name` and `n_lines`).

    Each line has a `file_name` and a 1-based `line_no` within that file. If numbered across files,
    it also has `idx`, its global position with the files sorted by name.
    """

    lines: DataFrame
    files: DataFrame


class TextFiles:
    """Reader for a UTF-8 text file or a directory of them. `only` restricts it to the given relative paths."""

    def __init__(
        self, spark: SparkSession, location: str, only: list[str] | None = None
    ):
        self._spark = spark
        self._location = location
        self._only = only
        self._folder = Folder(spark, location)

    def scan(self, parser: Parser, across_files: bool = False) -> Scan:
        text_df = self._spark.read.schema("value string").text(
            self._paths(), recursiveFileLookup=True
        )
        raw_lines = text_df.select(
            "_metadata.file_path", "_metadata.file_block_start", "value"
        )
        parsed = parser(raw_lines.toDF("_path", "_start", "line_text"))
        # Checkpoint because a second scan might split the files differently, e.g. after executor loss.
        lines = checkpoint(
            parsed.withColumn("_position", F.monotonically_increasing_id())
        )
        blocks = lines.groupBy("_path", "_start").agg(
            F.count("*").alias("n_lines"), F.min("_position").alias("_first")
        )
        file_name = _extract_file_name(self._place_of("_path"))
        lines, blocks = (
            df.withColumn("file_name", file_name) for df in (lines, blocks)
        )
        return _assign_line_numbers(lines, blocks, ["_path", "_start"], across_files)

    def listing(self) -> DataFrame:
        """List physical files without opening them: `path`, `length`, `modificationTime`, `place` and `file_name`."""
        return self._named(
            self._spark.read.load(
                self._paths(), "binaryFile", _LISTING_SCHEMA, recursiveFileLookup=True
            )
        )

    def arrivals(self, batch_bytes: int) -> DataFrame:
        """Stream the `listing`, with about `batch_bytes` of files per micro-batch."""
        reader = self._spark.readStream.options(
            maxBytesPerTrigger=batch_bytes, recursiveFileLookup=True
        )
        return self._named(reader.load(self._location, "binaryFile", _LISTING_SCHEMA))

    def unseen(
        self, loaded: DataFrame, among: DataFrame | None = None
    ) -> Iterator["TextFiles"]:
        """Yield files whose `file_name` is not in `loaded`, in name order, as one or more groups of bounded size.

        `among` restricts the search to a subset of the listing. A file with any part in it is read in full.
        """
        candidates = (
            (self.listing() if among is None else among)
            .select("file_name", "place")
            .distinct()
        )
        pending = checkpoint(candidates.join(loaded, "file_name", "left_anti"))
        limit = GROUP_FILES.of(self._spark)
        files = pending.orderBy("file_name").take(limit + 1)
        while True:
            yield TextFiles(
                self._spark, self._location, [file.place for file in files[:limit]]
            )
            if len(files) <= limit:
                return
            files = (
                pending.filter(F.col("file_name") > files[limit - 1].file_name)
                .orderBy("file_name")
                .take(limit + 1)
            )

    def skipped(self) -> tuple[int, int]:
        """Return the count and total bytes of hidden, in-progress or empty files in the entire directory."""
        listed_totals = (
            TextFiles(self._spark, self._location)
            .listing()
            .agg(F.count("*"), F.sum("length"))
            .first()
        )
        return tuple(
            total - (listed or 0)
            for total, listed in zip(self._folder.usage(), listed_totals)
        )

    def _paths(self) -> list[str]:
        if self._only is None:
            return [self._location]
        base = self._folder.base()
        return [
            re.sub(r"([\\*?\[\]{}])", r"\\\1", f"{base}/{relative_path}")
            for relative_path in self._only
        ]

    def _named(self, files: DataFrame) -> DataFrame:
        with_paths = files.withColumn(
            "place", self._place_of("_metadata.file_path")
        ).drop("content")
        return with_paths.withColumn("file_name", _extract_file_name(F.col("place")))

    def _place_of(self, uri_col: str) -> Column:
        """Return the path of a file, or of its part-file directory, relative to the input directory."""
        prefix_pattern = f"^[^:/]+:(?://[^/]*)?+(?:/[^/]*){{{self._folder.depth()}}}/"
        return _percent_decode(
            F.regexp_extract(uri_col, f"{prefix_pattern}(file_name=[^/]*/|.*)", 1)
        )


class LineTable:
    """Reader for files archived as rows of `file_name`, `byte_offset` and `line_text`. Used like `TextFiles`."""

    def __init__(self, df: DataFrame):
        self._rows = df

    def scan(self, parser: Parser, across_files: bool = False) -> Scan:
        """Parse and number the lines. Rows are unordered, so each block is first sorted by byte offset."""
        df = self._rows.withColumn(
            "_start", F.expr(f"byte_offset div {_TABLE_BLOCK_BYTES}")
        )
        block_keys = ["file_name", "_start"]
        blocks = df.groupBy(block_keys).agg(
            F.count("*").alias("n_lines"), F.lit(1).alias("_first")
        )
        position = F.row_number().over(
            Window.partitionBy(block_keys).orderBy("byte_offset")
        )
        lines = parser(df).withColumn("_position", position).drop("byte_offset")
        return _assign_line_numbers(lines, blocks, block_keys, across_files)

    def unseen(self, loaded: DataFrame) -> Iterator["LineTable"]:
        yield LineTable(self._rows.join(loaded, "file_name", "left_anti"))

    def skipped(self) -> tuple[int, int]:
        return 0, 0


LineSource = TextFiles | LineTable


def _percent_decode(encoded: Column) -> Column:
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def _extract_file_name(path: Column) -> Column:
    return F.when(
        path.endswith("/"),
        _percent_decode(F.regexp_extract(path, "(?s)=(.*?)(%2F)?/", 1)),
    ).otherwise(path)


def _assign_line_numbers(
    lines: DataFrame, blocks: DataFrame, block_keys: list[str], across_files: bool
) -> Scan:
    """Number lines consecutively across blocks by adding a per-block offset to each `_position`."""
    file_window = (
        Window.partitionBy("file_name")
        .orderBy(block_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    lines_before = {"line_no": F.sum("n_lines").over(file_window) - F.col("n_lines")}
    if across_files:
        blocks = with_prefix_sum(
            blocks, ["file_name", *block_keys], "n_lines", "_before"
        )
        lines_before["idx"] = F.col("_before")
    blocks = checkpoint(
        blocks.withColumns(
            {name: n + 1 - F.col("_first") for name, n in lines_before.items()}
        )
    )

    # Join on a hash, checked for collisions, so each block broadcasts three numbers regardless of path length.
    block_hash = F.xxhash64(*block_keys)
    n_blocks, n_hashes = blocks.agg(F.count("*"), F.count_distinct(block_hash)).first()
    if n_hashes == n_blocks <= BROADCAST_BLOCKS.of(lines.sparkSession):
        offsets = F.broadcast(blocks.select(block_hash.alias("_block"), *lines_before))
        joined = lines.withColumn("_block", block_hash).join(offsets, "_block")
    else:
        joined = lines.join(blocks.select(*block_keys, *lines_before), block_keys)
    data_cols = lines.drop("file_name", "_path", "_start", "_position").columns
    line_number_cols = [
        (F.col(name) + F.col("_position")).alias(name) for name in lines_before
    ]
    files = blocks.groupBy("file_name").agg(F.sum("n_lines").alias("n_lines"))
    return Scan(joined.select("file_name", *data_cols, *line_number_cols), files)
