"""Shuffle large numbers of small NumPy records by shard, without creating a Spark row per record."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from daybook.llm import arrays

PAYLOAD_SCHEMA = "shard int, is_compressed boolean, parcel binary"

# With many shards, a batch has few records per shard. Small payloads skip compression to avoid per-payload overhead.
_COMPRESSION_THRESHOLD = 32


def serialize_by_shard(records: np.ndarray, shard_ids: np.ndarray) -> pa.RecordBatch:
    """Serialize records into one row per shard, compressing large payloads in columnar layout."""
    order = np.sort(shard_ids << 32 | np.arange(len(shard_ids))) & 0xFFFFFFFF
    records, shard_ids = records.take(order), shard_ids[order]
    bounds = np.append(
        np.flatnonzero(arrays.find_group_starts(shard_ids)), len(shard_ids)
    )
    is_large = np.diff(bounds) >= _COMPRESSION_THRESHOLD
    compress = zstandard.ZstdCompressor(level=3).compress
    large_groups = (
        records[start:end]
        for start, end in zip(bounds[:-1][is_large], bounds[1:][is_large], strict=True)
    )
    compressed = [
        compress(b"".join(group[field].tobytes() for field in records.dtype.names))
        for group in large_groups
    ]
    payloads = pc.replace_with_mask(
        arrays.to_binary_array(records, bounds),
        is_large,
        pa.array(compressed, pa.binary()),
    )
    return pa.record_batch(
        {
            "shard": shard_ids[bounds[:-1]].astype(np.int32),
            "is_compressed": is_large,
            "parcel": payloads,
        }
    )


def apply_by_shard(
    payloads: DataFrame,
    dtype: np.dtype,
    func: Callable[[int, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``func`` with each shard's id and all its records, in no particular order."""

    def process_shard(table: pa.Table) -> pa.Table:
        uncompressed = (
            table["parcel"].filter(pc.invert(table["is_compressed"])).combine_chunks()
        )
        buffers = [arrays.flatten_bytes(uncompressed)[0]]
        decompress = zstandard.ZstdDecompressor().decompress
        for payload in table["parcel"].filter(table["is_compressed"]):
            buffers.append(_deserialize_records(decompress(payload.as_buffer()), dtype))
        records = np.frombuffer(bytearray().join(buffers), dtype)
        buffers.clear()
        return func(table["shard"][0].as_py(), records)

    # Assign shards to partitions round-robin; hash partitioning would give some tasks several times the average load.
    num_partitions = int(payloads.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        payloads.repartitionById(num_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(process_shard, schema)
    )


def _deserialize_records(payload: bytes, dtype: np.dtype) -> np.ndarray:
    records = np.empty(len(payload) // dtype.itemsize, dtype)
    for field, (field_dtype, offset) in dtype.fields.items():
        records[field] = np.frombuffer(
            payload, field_dtype, len(records), offset * len(records)
        )
    return records
