"""SimHash near-duplicate detection using a meet-in-the-middle search over Hamming balls.

Any two fingerprints within the radius share a midpoint within half the radius of both. Each distinct
fingerprint therefore emits all its bit-flip variants within half the radius as shuffle keys. Exact duplicates
share one fingerprint, so the rows per variant are bounded by the size of the ball: 65 for a radius of 2.

Fingerprints that share a variant are paired only with the one nearest to it. That one is within the radius of
both ends of any pair with that midpoint, so the connected components match an all-pairs comparison.
"""

from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tastemill.functions.batches import Batches
from tastemill.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    document_key,
    materialize_with_row_id,
    alias_passthrough_columns,
    text_bytes,
    materialize_and_clean_shuffle,
)
from tastemill.llm.groups import join_members_to_groups
from tastemill.llm.words import slice_batches_by_bytes
from tastemill.operators.components import label_connected_components
from tastemill.operators.ordering import top_n
from tastemill.operators.sizes import repartition_to_cores

SEED = 42

# Shingles per chunk, small enough that the per-bit counts of a chunk fit in 16 bits.
_CHUNK_SIZE = 2**15


def simhash_components(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint`, and the smallest id in its connected component.

    Fingerprints are linked if their Hamming distance is at most `radius`. A-Z are lower-cased, repeated
    shingles count each time, and tied bits resolve to 0. A text shorter than `shingle_words` is one shingle.
    A text with no words has fingerprint 0 and is linked like any other. `component_id` is null only if all
    ids in the component are null. Duplicate rows are preserved. Other columns are ignored.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words)
    members = join_members_to_groups(
        fingerprints,
        _find_component_representatives(fingerprints, radius),
        "fingerprint",
        "row",
    )
    return members.selectExpr(
        "doc.id AS doc_id", "fingerprint", "leader.doc.id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each component, with all its columns.

    Ties on id are broken by a content hash, and identical rows are deduplicated.
    """
    representatives = (
        _find_component_representatives(
            _fingerprint_documents(docs, shingle_words), radius
        )
        .filter("leader = first")
        .select("leader.doc")
    )
    rows, output_columns = alias_passthrough_columns(docs, "doc_id", "text")
    tiebreaker = F.to_json(F.struct(*(name for name in rows.columns if name != "text")))
    # Cast to the exact type of the stored key so that the join reuses this shuffle of the texts.
    deduplicated = top_n(
        rows.withColumn("doc", document_key().cast(DOCUMENT_KEY_TYPE)),
        ["doc"],
        [tiebreaker],
        1,
    )
    return deduplicated.join(representatives, "doc", "left_semi").select(output_columns)


def find_hamming_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return edges `(a, b)` between distinct fingerprints that give the same components as all pairs within `radius`."""
    flip_masks = [
        f"{int(np.uint64(sum(1 << bit for bit in bits)).astype(np.int64))}L"
        for distance in range((radius + 1) // 2 + 1)
        for bits in combinations(range(64), distance)
    ]
    mask_array = F.expr(f"array({', '.join(flip_masks)})")
    # The mask index is enough to recover the fingerprint, and it sorts by distance from the variant.
    variants = fingerprints.select(
        "fingerprint", F.posexplode(mask_array).alias("number", "flip")
    ).selectExpr("fingerprint ^ flip AS variant", "number")
    with_nearest = variants.withColumn(
        "nearest", F.min("number").over(Window.partitionBy("variant"))
    )
    a, b = (
        F.col("variant").bitwiseXOR(mask_array[F.col(index_col)])
        for index_col in ("number", "nearest")
    )
    pairs = with_nearest.filter("number != nearest").select(
        F.least(a, b).alias("a"), F.greatest(a, b).alias("b")
    )
    return pairs.distinct().filter(F.expr("bit_count(a ^ b)") <= radius)


def _find_component_representatives(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return the `first` document of each distinct `fingerprint`, and the first of its component as `leader`."""
    first_doc = F.min(F.struct(F.isnull("doc.id").alias("unnamed"), "doc"))
    distinct = materialize_and_clean_shuffle(
        fingerprints.groupBy("fingerprint").agg(first_doc.alias("first"))
    )
    edges = materialize_and_clean_shuffle(find_hamming_links(distinct, radius))
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = label_connected_components(nodes, edges).withColumnRenamed(
        "node", "fingerprint"
    )
    representatives = (
        labels.join(distinct, "fingerprint")
        .groupBy("label")
        .agg(F.min("first").alias("leader"))
    )
    linked = join_members_to_groups(labels, representatives, "label", "fingerprint")
    return distinct.join(linked, "fingerprint", "left").withColumn(
        "leader", F.coalesce("leader", "first")
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in slice_batches_by_bytes(batches):
            fingerprints = b"".join(
                map(
                    partial(_compute_simhash, shingle_words=shingle_words),
                    batch["text"].to_pylist(),
                )
            )
            yield pa.record_batch(
                {
                    "doc": batch["doc"],
                    "fingerprint": np.frombuffer(fingerprints, np.int64),
                }
            )

    texts = repartition_to_cores(docs).select(document_key(), text_bytes())
    return materialize_with_row_id(
        texts.mapInArrow(
            fingerprint_batches, f"doc {DOCUMENT_KEY_TYPE}, fingerprint bigint"
        )
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[n:] for n in range(min(shingle_words, len(words)))))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(chunk := np.fromiter(islice(hashes, _CHUNK_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(chunk)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()
