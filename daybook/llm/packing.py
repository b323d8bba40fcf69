"""Pack documents into training sequences without splitting any document that fits in one sequence.

The packing plan is computed for the whole corpus from the histogram of chunk lengths. Each chunk is then assigned
a slot in that plan by its global rank, so the result does not depend on how the input is partitioned.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from daybook.llm import arrays, best_two_fit
from daybook.llm.arrays import Batches
from daybook.llm.corpus import select_texts
from daybook.llm.tokens import Vocabulary
from daybook.sources.scratch import materialize

# A block of consecutive slots for equal-length chunks: ``abreast`` slots per sequence over a range of sequences.
_SLOT_BLOCK_DTYPE = np.dtype(
    [(name, np.int64) for name in ("length", "sequence", "offset", "abreast", "seats")]
)


def chunk_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 2048
) -> DataFrame:
    """Return ``doc_id``, ``piece``, ``start``, ``length`` and binary ``ids`` per chunk of at most ``capacity`` tokens.

    Only longer documents are split, into full chunks and a remainder. A null or empty text yields one chunk containing
    the end token. Each row is treated as a separate document, even if it is a duplicate or has a null id.
    """
    encode = vocabulary.encoder(docs.sparkSession)

    def chunk_batches(batches: Batches) -> Batches:
        for batch, ids, bounds in encode(batches):
            row_idx, chunk_idx = arrays.expand_row_indices(
                -(-np.diff(bounds) // capacity)
            )
            chunk_bounds = np.append(bounds[row_idx] + chunk_idx * capacity, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * capacity,
                    "length": np.diff(chunk_bounds),
                    "ids": arrays.to_binary_array(ids, chunk_bounds),
                }
            )

    return select_texts(docs).mapInArrow(
        chunk_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_chunks(
    chunks: DataFrame, capacity: int = 2048, lanes: int = 1024
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, both contiguous from 0, using best-two-fit packing.

    All columns are preserved, so drop ``ids`` first if only the layout is needed. Equal-length chunks are salted
    into ``lanes`` groups for ranking, so that a very common length does not cause skew. Ties are broken by a hash
    of ``doc_id`` and ``piece``. Empty input produces an empty result.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"), "pieces")
    blocks = _build_slot_blocks(_compute_length_histogram(chunks, capacity))
    block_bounds = arrays.lengths_to_bounds(blocks["seats"])

    @arrow_udf("sequence_id bigint, offset bigint")
    def lookup_slot(ranks: pa.Array) -> pa.Array:
        block_idx = np.searchsorted(block_bounds, ranks.to_numpy(), side="right") - 1
        block = blocks[block_idx]
        sequence_idx, slot_idx = np.divmod(
            ranks.to_numpy() - block_bounds[block_idx], block["abreast"]
        )
        slot = [
            block["sequence"] + sequence_idx,
            block["offset"] + slot_idx * block["length"],
        ]
        return pa.StructArray.from_arrays(slot, ["sequence_id", "offset"])

    return (
        _rank_by_length(chunks, lanes)
        .select("piece", lookup_slot("rank").alias("seat"))
        .select("piece.*", "seat.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate binary ``ids`` per ``sequence_id``, with chunk ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id"))).alias("pieces")
    ids = expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)").alias("ids")
    sequences = packed.groupBy("sequence_id").agg(ids, sorted_chunks)
    return sequences.selectExpr(
        "sequence_id", "ids", "pieces.doc_id AS doc_ids", "pieces.offset AS offsets"
    )


def _compute_length_histogram(chunks: DataFrame, capacity: int) -> np.ndarray:
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(chunks.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces do not have a length from 1 to {capacity}"
        )
    return np.array([counts.get(length, 0) for length in range(capacity + 1)])


def _build_slot_blocks(histogram: np.ndarray) -> np.ndarray:
    """Build the slot blocks of the packing plan, sorted by length to match the chunk ranks."""
    blocks, sequence_id = [], 0
    for pattern, repeats in best_two_fit.generate_packing_patterns(histogram):
        offset = 0
        for length, slots_per_sequence in sorted(pattern.items(), reverse=True):
            blocks.append(
                (
                    length,
                    sequence_id,
                    offset,
                    slots_per_sequence,
                    slots_per_sequence * repeats,
                )
            )
            offset += length * slots_per_sequence
        sequence_id += repeats
    return np.array(sorted(blocks), _SLOT_BLOCK_DTYPE)


def _rank_by_length(chunks: DataFrame, lanes: int) -> DataFrame:
    """Return each row as the struct ``piece``, with its zero-based global ``rank`` by ascending length."""
    salt = pmod(xxhash64("doc_id", "piece"), lit(lanes)).alias("lane")
    salted = chunks.select(struct("*").alias("piece"), "length", salt)
    salt_counts = salted.groupBy("length", "lane").agg(count("*").alias("size"))
    length_counts = salt_counts.groupBy("length").agg(F.sum("size").alias("size"))
    # There is one row per length, so the size of this unpartitioned window is bounded by the capacity.
    length_offsets = length_counts.selectExpr(
        "length", "sum(size) OVER (ORDER BY length) - size AS shorter"
    )
    rank_offsets = salt_counts.join(broadcast(length_offsets), "length").selectExpr(
        "length",
        "lane",
        "shorter + sum(size) OVER (PARTITION BY length ORDER BY lane) - size AS ahead",
    )
    local_rank = (
        row_number().over(
            Window.partitionBy("length", "lane").orderBy("piece.doc_id", "piece.piece")
        )
        - 1
    )
    # The window's partition key matches the join key, so the chunks are shuffled only once.
    ranked = salted.withColumn("place", local_rank).join(
        rank_offsets, ["length", "lane"]
    )
    return ranked.selectExpr("piece", "ahead + place AS rank")
