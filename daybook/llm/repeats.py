"""Exact, byte-level substring deduplication: remove every passage that already occurs in an earlier document.

The corpus is parsed into prefix-free phrases, which are sharded by trigger and suffix-sorted:

1. Shuffle only the trigger hashes to find triggers shared by multiple documents. No other phrase can be a duplicate.
2. Shuffle the phrases of those triggers with their bytes and suffix-sort them, so equal windows are adjacent. Hashes
   only select candidates; equality is always checked on the bytes.
3. Join the duplicate windows back to their documents and remove their bytes.

Each task deduplicates its own documents before the shuffle, so even a passage shared by a third of the corpus reaches
its shard only once per batch. Triggers that are still hot keys are partitioned by the hash of the whole window.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, desc, length, lit

from daybook.llm import arrays
from daybook.llm.arrays import Batches
from daybook.llm.corpus import document_id
from daybook.llm.parcels import PAYLOAD_SCHEMA, apply_by_shard, serialize_by_shard
from daybook.llm.prefix_free import (
    PrefixFreeParser,
    sliding_window_reduce,
    string_hashes,
)
from daybook.session import session_defaults
from daybook.sources.scratch import materialize

# Texts are keyed by id and checksum. The checksum distinguishes rows that share an id.
_TEXT_KEY_FIELDS = [("doc_id", "<i8"), ("variant", "<u4")]
_KEY_COLUMNS = [name for name, _ in _TEXT_KEY_FIELDS]
# ``mark`` is the half of the trigger hash not used for sharding. An occurrence with weight 0 is known to be shared.
_MARK_DTYPE = np.dtype([("mark", "<u4")])
_OCCURRENCE_DTYPE = np.dtype([*_TEXT_KEY_FIELDS, *_MARK_DTYPE.descr, ("weight", "<u2")])
_REMOVAL_DTYPE = np.dtype([("at", "<u4"), ("lost", "<u4")])

# Delete a step's shuffle files as soon as its result is materialized.
_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_BATCH_BYTES = 4 * arrays.MEGABYTE
_PHRASES_PER_SORT = 100_000
_MAX_HOT_TRIGGERS = 100_000


def remove_repeats(
    docs: DataFrame, min_bytes: int = 50, shard_bytes: int = 8 * arrays.MEGABYTE
) -> DataFrame:
    """Remove passages that already occur in an earlier document.

    Returns each row's ``doc_id``, ``n_bytes``, ``removed`` byte ranges (``start``, exclusive ``end``) and ``kept``
    text, which is binary because a range may end inside a multi-byte character.

    A byte is removed if it lies in a substring of ``min_bytes`` bytes that also occurs in the original text of a
    document with a smaller id. Repeats within one document and texts shorter than ``min_bytes`` are kept; null is
    treated as empty. Rows that share an id are not deduplicated against each other, and rows with a null id are
    excluded from matching. Each shard covers about ``shard_bytes`` of text, which bounds task memory without
    affecting the result.
    """
    parser = PrefixFreeParser(min_bytes)
    text = coalesce(col("text").cast("string"), lit("")).cast("binary")
    texts = docs.select(document_id(), crc32(text).alias("variant"), text.alias("text"))
    total_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = n_partitions * max(1, round(total_bytes / shard_bytes / n_partitions))
    hot_threshold = max(100, total_bytes // shards // (16 * parser.reach))

    marks, hot_triggers = _find_shared_triggers(
        texts.filter("doc_id IS NOT NULL"), parser, shards, hot_threshold
    )
    removals = _earlier_elsewhere(
        _join_messages(texts, marks, _MARK_DTYPE), parser, shards, hot_triggers
    )

    def apply_removals(batches: Batches) -> Batches:
        return (
            _remove_duplicate_windows(batch, parser)
            for batch in arrays.split_batches(batches)
        )

    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
    return _join_messages(texts, removals, _REMOVAL_DTYPE).mapInArrow(
        apply_removals, schema
    )


def _find_shared_triggers(
    texts: DataFrame, parser: PrefixFreeParser, shards: int, hot_threshold: int
) -> tuple[DataFrame, np.ndarray]:
    """Return messages listing each text's shared marks, and the keys of triggers in over ``hot_threshold`` texts."""

    def emit_occurrences(batches: Batches) -> Batches:
        for batch in arrays.split_batches(batches, _BATCH_BYTES):
            parsed = parser.parse(*arrays.flatten_bytes(batch["text"]))
            triggers, trigger_idx = arrays.distinct(parsed.trigger)
            pairs = np.sort(parsed.row << 32 | trigger_idx)
            row_idx, trigger_idx = np.divmod(
                pairs[arrays.find_group_starts(pairs)], 1 << 32
            )
            # Pre-aggregate: one occurrence per trigger carries the count for the whole batch. The others only need
            # to be joined back to their texts, so they can go to any shard.
            representative = np.zeros(len(triggers), np.int64)
            representative[trigger_idx] = np.arange(len(trigger_idx))
            occurrences = _allocate_records(_OCCURRENCE_DTYPE, batch, row_idx)
            occurrences["mark"], routing_keys = triggers.to_numpy()[
                trigger_idx
            ], _document_routing_keys(occurrences)
            occurrences["weight"][representative], routing_keys[representative] = (
                np.bincount(trigger_idx),
                triggers.to_numpy(),
            )
            yield serialize_by_shard(occurrences, _assign_shards(routing_keys, shards))

    def count_occurrences(shard: int, occurrences: np.ndarray) -> pa.Table:
        marks, mark_idx = arrays.distinct(occurrences["mark"])
        totals = np.bincount(mark_idx, occurrences["weight"]).astype(np.int64)
        shared = occurrences[(totals[mark_idx] > 1) | (occurrences["weight"] == 0)]
        hot_keys = shard << 32 | marks.to_numpy()[totals > hot_threshold].astype(
            np.int64
        )
        hot_triggers = pa.table(
            {"name": hot_keys, "texts": totals[totals > hot_threshold]}
        )
        return pa.concat_tables(
            [_serialize_messages(shared, _MARK_DTYPE, shards), hot_triggers],
            promote_options="default",
        )

    payloads = texts.mapInArrow(emit_occurrences, PAYLOAD_SCHEMA)
    with session_defaults(texts.sparkSession, _SHUFFLE_CLEANUP_CONFIG):
        results = materialize(
            apply_by_shard(
                payloads,
                _OCCURRENCE_DTYPE,
                count_occurrences,
                f"{PAYLOAD_SCHEMA}, name bigint, texts bigint",
            ),
            "triggers",
        )
    # Hot triggers beyond this limit still give exact results, but each is processed by a single task.
    hot_triggers = (
        results.filter("name IS NOT NULL")
        .orderBy(desc("texts"), "name")
        .select("name")
        .take(_MAX_HOT_TRIGGERS)
    )
    return results.filter("name IS NULL"), np.array(hot_triggers, np.int64).ravel()


def _earlier_elsewhere(
    marked: DataFrame, parser: PrefixFreeParser, shards: int, crowded: np.ndarray
) -> DataFrame:
    """Return messages listing each text's windows that also occur in a document with a smaller id."""
    fields = [
        *_TEXT_KEY_FIELDS,
        *_REMOVAL_DTYPE.descr,
        ("open", "<u4"),
        ("lot", "u1"),
        ("context", "u1", parser.context_bytes),
    ]
    phrase_dtype = np.dtype(fields)

    def flag_duplicates(phrases: np.ndarray) -> np.ndarray:
        duplicate_mask = parser.later_windows(
            phrases["context"], phrases["open"], phrases["doc_id"]
        )
        phrases["lost"] |= duplicate_mask
        phrases["open"] &= ~duplicate_mask
        return phrases

    def emit_phrases(batches: Batches) -> Batches:
        for batch in arrays.split_batches(
            (batch.drop_null() for batch in batches), _BATCH_BYTES
        ):
            data, bounds = arrays.flatten_bytes(batch["text"])
            parsed = parser.parse(data, bounds)
            row_idx, messages = _deserialize_messages(batch, _MARK_DTYPE)
            phrase_keys = parsed.row << 32 | parsed.trigger.astype(np.uint32)
            shared = np.flatnonzero(
                pc.is_in(phrase_keys, pa.array(row_idx << 32 | messages["mark"]))
            )
            for start in range(0, len(shared), _PHRASES_PER_SORT):
                indices = shared[start : start + _PHRASES_PER_SORT]
                phrases = _allocate_records(phrase_dtype, batch, parsed.row[indices])
                phrases["at"], phrases["open"] = (
                    parsed.at[indices] - bounds[parsed.row[indices]],
                    parsed.windows[indices],
                )
                phrases["context"] = parser.contexts(data, parsed.at[indices])
                is_resolved = flag_duplicates(phrases)["open"] == 0
                phrases["context"] *= parser.bytes_in(phrases["open"])
                routing_keys = np.where(
                    is_resolved,
                    _document_routing_keys(phrases),
                    parsed.trigger[indices],
                )
                is_hot = (
                    np.isin(
                        _assign_shards(routing_keys, shards) << 32
                        | routing_keys.astype(np.uint32),
                        crowded,
                    )
                    & ~is_resolved
                )
                phrases, routing_keys = _split_by_window(
                    phrases, routing_keys, is_hot, parser
                )
                phrases["lot"] = routing_keys
                yield serialize_by_shard(phrases, _assign_shards(routing_keys, shards))

    def find_shard_duplicates(_: int, phrases: np.ndarray) -> pa.Table:
        unresolved = np.flatnonzero(phrases["open"])
        buckets = phrases["lot"][unresolved].astype(int) % (
            len(unresolved) // _PHRASES_PER_SORT + 1
        )
        for indices in (unresolved[buckets == bucket] for bucket in np.unique(buckets)):
            phrases[indices] = flag_duplicates(phrases[indices])
        return _serialize_messages(phrases[phrases["lost"] > 0], _REMOVAL_DTYPE, shards)

    return apply_by_shard(
        marked.mapInArrow(emit_phrases, PAYLOAD_SCHEMA),
        phrase_dtype,
        find_shard_duplicates,
        PAYLOAD_SCHEMA,
    )


def _split_by_window(
    phrases: np.ndarray,
    routing_keys: np.ndarray,
    split_mask: np.ndarray,
    parser: PrefixFreeParser,
) -> tuple[np.ndarray, np.ndarray]:
    """Explode the selected phrases into one record per unresolved window, routed by the hash of the whole window."""
    phrase_idx, bit = np.nonzero(
        phrases["open"][split_mask, None] >> np.arange(parser.reach) & 1
    )
    exploded = phrases[split_mask][phrase_idx]
    exploded["open"] = 1 << bit
    starts = np.arange(len(exploded)) * parser.context_bytes + parser.reach - 1 - bit
    window_hashes = string_hashes(exploded["context"].ravel(), starts, parser.length)
    return np.concatenate([phrases[~split_mask], exploded]), np.concatenate(
        [routing_keys[~split_mask], window_hashes]
    )


def _remove_duplicate_windows(
    batch: pa.RecordBatch, parser: PrefixFreeParser
) -> pa.RecordBatch:
    data, bounds = arrays.flatten_bytes(batch["text"])
    row_idx, removals = _deserialize_messages(batch, _REMOVAL_DTYPE)
    is_start = np.zeros(parser.length - 1 + len(data), bool)
    trigger_offsets = parser.length - 1 + bounds[row_idx] + removals["at"]
    for bit in range(parser.reach):
        is_start[trigger_offsets[removals["lost"] >> bit & 1 == 1] - bit - 1] = True
    is_removed = sliding_window_reduce(np.maximum, is_start, parser.length)

    starts, ends = arrays.find_runs(is_removed, bounds)
    span_bounds = np.searchsorted(starts, bounds)
    text_offsets = np.repeat(bounds[:-1], np.diff(span_bounds))
    spans = pa.StructArray.from_arrays(
        [starts - text_offsets, ends - text_offsets], ["start", "end"]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(bounds),
            "removed": arrays.to_list_array(spans, span_bounds),
            "kept": arrays.to_binary_array(
                data[~is_removed],
                bounds - arrays.lengths_to_bounds(ends - starts)[span_bounds],
            ),
        }
    )


def _allocate_records(
    dtype: np.dtype, batch: pa.RecordBatch, row_idx: np.ndarray
) -> np.ndarray:
    """Allocate zeroed records and fill in their key columns from the given rows of the batch."""
    records = np.zeros(len(row_idx), dtype)
    for column in _KEY_COLUMNS:
        records[column] = batch[column].to_numpy()[row_idx]
    return records


def _document_routing_keys(records: np.ndarray) -> np.ndarray:
    return arrays.splitmix64(records["doc_id"])


def _assign_shards(routing_keys: np.ndarray, shards: int) -> np.ndarray:
    return ((routing_keys >> 32) * shards >> 32).view(np.int64)


def _serialize_messages(
    records: np.ndarray, message_dtype: np.dtype, shards: int
) -> pa.Table:
    """Serialize the records' key and ``message_dtype`` fields into payloads sharded by document."""
    record_dtype = np.dtype([*_TEXT_KEY_FIELDS, *message_dtype.descr])
    return pa.table(
        serialize_by_shard(
            records[list(record_dtype.names)].astype(record_dtype),
            _assign_shards(_document_routing_keys(records), shards),
        )
    )


def _join_messages(
    texts: DataFrame, payloads: DataFrame, message_dtype: np.dtype
) -> DataFrame:
    """Left join each text to its messages, packed into the ``news`` column.

    Both call sites use the same join, so Spark reuses one shuffle of the texts. The sort-merge join also orders them,
    so a retried task forms the same batches and resolves the same windows.
    """

    def group_by_text(_: int, records: np.ndarray) -> pa.Table:
        records = records.take(np.lexsort([records["variant"], records["doc_id"]]))
        starts = np.flatnonzero(
            arrays.find_group_starts(records["variant"], records["doc_id"])
        )
        messages = arrays.to_binary_array(
            records[list(message_dtype.names)].astype(message_dtype),
            np.append(starts, len(records)),
        )
        return pa.table(
            {
                column: records[column][starts].astype(np.int64)
                for column in _KEY_COLUMNS
            }
            | {"news": messages}
        )

    record_dtype = np.dtype([*_TEXT_KEY_FIELDS, *message_dtype.descr])
    schema = "doc_id bigint, variant bigint, news binary"
    return texts.join(
        apply_by_shard(payloads, record_dtype, group_by_text, schema).hint("merge"),
        _KEY_COLUMNS,
        "left",
    )


def _deserialize_messages(
    batch: pa.RecordBatch, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = arrays.flatten_bytes(batch["news"].fill_null(b""))
    return np.repeat(
        np.arange(len(batch)), np.diff(bounds) // dtype.itemsize
    ), data.view(dtype)
