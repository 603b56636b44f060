"""Every corpus operator with its production settings, as a function of `(spark, data_dir)`.

`data_dir` contains `documents.parquet`, `labels.parquet` and `embeddings.parquet`. Where a result can be
expressed in SQL, the function is followed by a DuckDB query that the tests use as a reference implementation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.llm.corpus import WHITESPACE_PATTERN, text_or_empty
from tastemill.llm.exact_dedup import find_exact_duplicates
from tastemill.llm.line_dedup import remove_repeated_lines
from tastemill.llm.mixing import MixConfig, plan_mix
from tastemill.llm.neighbours import VantageIndex
from tastemill.llm.packing import pack_pieces
from tastemill.llm.quality import QualityModel, fit_quality, score_quality
from tastemill.llm.sharding import (
    ShardConfig,
    assign_shards,
    link_identical_texts,
    stored_size,
)
from tastemill.llm.simhash import simhash_components
from tastemill.llm.substring_dedup import remove_repeated_spans
from tastemill.llm.token_counts import count_tokens
from tastemill.llm.vocabulary import tokenizer_file
from tastemill.queries.common import table_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
PACKING_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 4096
NEIGHBOURS, QUERY_EVERY = 10, 100
SHINGLE_WORDS, BIT_RADIUS = 3, 2
WINDOW_WORDS = 35
QUALITY_THRESHOLD, FOLDS = 0.3, 5
MIX_CONFIG = MixConfig(weights=(5, 2, 1), share=1.0, max_copies=3)
SHARD_CONFIG = ShardConfig(n_shards=16)

# On 50,000 evenly distributed 64-dimensional embeddings, recall is 0.987 at this factor. It drops quickly above 6.
PRUNING_FACTOR = 5.0


def read_input_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def held_out() -> Column:
    """Flag the one in five ids that are held out of training to evaluate the classifier."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(True))


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents in `data_dir`, excluding the holdout set."""
    labels = read_input_table(spark, data_dir, "labels").filter(~held_out())
    return fit_quality(
        read_input_table(spark, data_dir, "documents"),
        labels.selectExpr("doc_id", "quality AS label"),
    )


def training_pieces(docs: DataFrame) -> DataFrame:
    """Return the packed pieces with their token ids and a CRC32 checksum of those ids."""
    pieces = pack_pieces(
        docs, tokenizer_file(PACKING_TOKENIZER), END_ID, SEQUENCE_TOKENS
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context length."""
    counts = count_tokens(
        read_input_table(spark, data_dir, "documents"),
        tokenizer_file(COUNTING_TOKENIZER),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of every hundredth embedding, with Euclidean distance as `score`."""
    vectors = read_input_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    neighbours = VantageIndex.build(vectors).search(queries, NEIGHBOURS, PRUNING_FACTOR)
    return neighbours.withColumnRenamed("distance", "score")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component of near-duplicates."""
    components = simhash_components(
        read_input_table(spark, data_dir, "documents"), SHINGLE_WORDS, BIT_RADIUS
    )
    return components.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed by substring deduplication, and a digest of the remaining words."""
    deduplicated = remove_repeated_spans(
        read_input_table(spark, data_dir, "documents"), WINDOW_WORDS
    )
    digest = F.sha2(F.trim(F.regexp_replace("text", WHITESPACE_PATTERN, " ")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS n, len(words) AS n_words FROM split),
windows AS (
    SELECT *, CASE WHEN n + {WINDOW_WORDS - 1} <= n_words THEN string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY n ROWS BETWEEN CURRENT ROW AND {WINDOW_WORDS - 1} FOLLOWING) END AS passage
    FROM words),
judged AS (SELECT doc_id, n, word, count(passage) OVER (PARTITION BY passage) > 1 AS repeats FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY n ROWS {WINDOW_WORDS - 1} PRECEDING) AS removed
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY n) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and which member is kept."""
    return find_exact_duplicates(read_input_table(spark, data_dir, "documents"))


EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents)
SELECT doc_id, first(doc_id) OVER (PARTITION BY content ORDER BY chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM texts"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, and whether it passes the quality filter."""
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    scores = score_quality(
        read_input_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    plan = plan_mix(read_input_table(spark, data_dir, "documents"), MIX_CONFIG)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's lines that match an earlier corpus line exactly or within an edit distance of two."""
    return remove_repeated_lines(read_input_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    return training_pieces(read_input_table(spark, data_dir, "documents")).drop("ids")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and co-locating identical texts if they fit."""
    docs = read_input_table(spark, data_dir, "documents")
    items = docs.select(
        "doc_id",
        stored_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
    )
    return assign_shards(items, link_identical_texts(docs), SHARD_CONFIG).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )
