"""Sequence packing: concatenate all documents' token ids and split them into fixed-length training sequences.

The first pass tokenizes each partition and writes its token ids with partition-local offsets. A prefix sum
over the partition totals converts these to global offsets, and the second pass splits each document at
window boundaries. Token ids are never shuffled, and only the final sequence can be short.
"""

from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.batches import Batches
from tastemill.llm.corpus import document_id, text_bytes, materialize_and_clean_shuffle
from tastemill.llm.encoding import ID_TYPE, encoder_for
from tastemill.llm.vocabulary import once_per_worker, read_tokenizer
from tastemill.llm.words import ragged_range, slice_batches_by_bytes
from tastemill.operators.sizes import repartition_to_cores

ID_BYTES = ID_TYPE.itemsize

_ENCODED_SCHEMA = (
    "doc_id bigint, part bigint, before bigint, doc_tokens bigint, ids binary"
)
_PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def pack_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 4096,
    cache_slots: int = 2**21,
) -> DataFrame:
    """Tokenize and pack documents, returning one boundary record per document piece in a sequence.

    A piece holds `length` token ids from position `start` of the document's `doc_tokens`, and begins at `offset`
    in sequence `sequence_id`. Its `ids` are little-endian unsigned 32-bit integers.

    `end_id` is appended to every document, so a null or empty text yields only that token. A long document spans
    multiple sequences. Each row is a separate document, even if it is a duplicate or has a null id. Documents
    follow the input's partition order. Other columns are ignored.

    Any `tokenizers` file is supported. A word-end tokenizer is several times faster, because each worker then
    caches per-word token ids in `cache_slots` slots of 64 bytes.
    """
    spark = docs.sparkSession
    definition = read_tokenizer(spark, tokenizer_path)
    encoder_config = spark.sparkContext.broadcast(
        {"definition": definition, "cache_slots": cache_slots}
    )
    encode = partial(_encode_batches, shared=encoder_config, end_id=end_id)
    encoded = materialize_and_clean_shuffle(
        repartition_to_cores(docs)
        .select(document_id(), text_bytes())
        .mapInArrow(encode, _ENCODED_SCHEMA)
    )

    partition_totals = dict(sorted(encoded.groupBy("part").sum("doc_tokens").collect()))
    offsets = spark.sparkContext.broadcast(
        dict(zip(partition_totals, accumulate(partition_totals.values(), initial=0)))
    )
    return encoded.mapInArrow(
        partial(_split_into_pieces, offsets=offsets, window=window), _PIECES_SCHEMA
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 4096) -> DataFrame:
    """Return one row per sequence with its `sequence_id`, unpadded `length`, `boundaries` and `ids`.

    A short sequence is padded to `window`, unless its length is a power of two.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("length")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_bytes = (
        F.when(F.bit_count("length") == 1, F.col("length")).otherwise(window) * ID_BYTES
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
            "boundaries"
        ),
        F.rpad(
            ids, padded_bytes.cast("int"), F.lit(pad_id.to_bytes(ID_BYTES, "little"))
        ).alias("ids"),
    )


def _encode_batches(batches: Batches, shared: Broadcast, end_id: int) -> Batches:
    batch_offset = 0
    for batch in slice_batches_by_bytes(batches):
        flat_ids, counts = once_per_worker(shared, encoder_for).encode(
            batch["text"].to_pylist()
        )
        ids_with_eos, doc_lengths = (
            np.insert(flat_ids, counts.cumsum(), end_id),
            counts + 1,
        )
        ids = [
            tokens.tobytes()
            for tokens in np.split(ids_with_eos, doc_lengths.cumsum()[:-1])
        ]
        partition_ids = np.full(len(batch), TaskContext.get().partitionId())
        local_offsets = batch_offset + doc_lengths.cumsum() - doc_lengths
        yield pa.record_batch(
            dict(
                doc_id=batch["doc_id"],
                part=partition_ids,
                before=local_offsets,
                doc_tokens=doc_lengths,
                ids=ids,
            )
        )
        batch_offset += doc_lengths.sum()


def _split_into_pieces(batches: Batches, offsets: Broadcast, window: int) -> Batches:
    for batch in slice_batches_by_bytes(batches, "ids"):
        global_offsets = (
            np.array(
                [
                    offsets.value[partition_id]
                    for partition_id in batch["part"].to_pylist()
                ]
            )
            + batch["before"].to_numpy()
        )
        doc_lengths, ids = batch["doc_tokens"].to_numpy(), batch["ids"].to_pylist()
        doc_idx, piece_idx = ragged_range(
            (global_offsets + doc_lengths - 1) // window - global_offsets // window + 1
        )
        sequence_ids = global_offsets[doc_idx] // window + piece_idx
        start = np.maximum(sequence_ids * window - global_offsets[doc_idx], 0)
        stop = np.minimum(
            (sequence_ids + 1) * window - global_offsets[doc_idx], doc_lengths[doc_idx]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "start": start,
                "length": stop - start,
                "doc_tokens": doc_lengths[doc_idx],
                "sequence_id": sequence_ids,
                "offset": (global_offsets[doc_idx] + start) % window,
                "ids": [
                    ids[i][low * ID_BYTES : high * ID_BYTES]
                    for i, low, high in zip(doc_idx, start, stop)
                ],
            }
        )
