"""Store a tokenized corpus in seekable Zstandard files, in ascending order of ``doc_id``.

A store is a directory with ``shards/*.zst`` and a Parquet ``manifest`` with one row per shard. Each task attempt
writes to unique file names, and only attempts that Spark commits are recorded in the manifest. A failed or retried
task therefore leaves at most orphan files that readers ignore, and a store without a manifest is incomplete.
"""

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set
from tokenizers import Tokenizer

from daybook.llm import arrays
from daybook.llm.arrays import Batches
from daybook.llm.corpus import document_id, select_texts
from daybook.llm.seekable import SeekableReader, SeekableWriter
from daybook.llm.tokens import EncodedBatches, Vocabulary
from daybook.sources.folders import Folder
from daybook.sources.scratch import materialized

_SHARD_SCHEMA = "file string, first_doc_id bigint, last_doc_id bigint, n_docs bigint, n_tokens bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_TOKENS_PER_BATCH = 1 << 20
# Bounds memory use, since a writer buffers its shard's document index and seek table.
_MAX_SHARD_DOCS = 200_000


def write_token_files(
    docs: DataFrame,
    vocabulary: Vocabulary,
    path: str,
    shard_tokens: int = 1 << 25,
    level: int = 3,
) -> None:
    """Tokenize all documents and write them to a new store at ``path``, which must be accessible to every executor.

    A shard is closed once it reaches ``shard_tokens`` tokens; documents are never split. A null or empty text is
    stored as just the end-of-document token. Every row is stored: rows with a null id come first, and rows that share
    an id are ordered by text. Empty input produces a store with no shards. A completed store is never overwritten.
    """
    spark = docs.sparkSession
    if Folder(spark, f"{path}/manifest").exists():
        raise FileExistsError(f"{path} already holds a token store")
    uri = _shards_uri(spark, path)
    max_token_id = max(
        vocabulary.end_id,
        *Tokenizer.from_str(vocabulary.definition).get_vocab().values(),
    )
    id_bytes = 2 if max_token_id < 1 << 16 else 4
    encode = vocabulary.encoder(spark)

    def write_shards(batches: Batches) -> Batches:
        filesystem, folder = fs.FileSystem.from_uri(uri)
        filesystem.create_dir(folder)
        documents = _iter_documents(encode(batches))
        for shard_idx, first_doc in enumerate(documents):
            file_name = f"{TaskContext.get().partitionId():07d}-{shard_idx:06d}-{uuid.uuid4().hex}.zst"
            stream = filesystem.open_output_stream(
                f"{folder}/{file_name}", compression=None, buffer_size=arrays.MEGABYTE
            )
            stats = _fill_shard(
                SeekableWriter(stream, id_bytes, level),
                chain([first_doc], documents),
                shard_tokens,
            )
            yield pa.record_batch(
                {"file": [file_name]}
                | {key: pa.array([n], pa.int64()) for key, n in stats.items()}
            )

    sorted_texts = (
        select_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    with materialized(
        spark, sorted_texts.mapInArrow(write_shards, _SHARD_SCHEMA), "shards"
    ) as shards:
        # File names sort in document order. The unpartitioned window is safe because it has only one row per file.
        start = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
        shards.withColumn("start", start).write.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read every stored document as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and binary ``ids``."""
    uri = _shards_uri(spark, path)

    def read_shards(batches: Batches) -> Batches:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            with _open_shard(uri, shard["file"]) as file:
                reader = SeekableReader(pa.BufferReader(file.read_buffer()))
            yield from _read_document_batches(
                reader, np.arange(len(reader.contents)), shard["start"]
            )

    shards = spark.read.parquet(f"{path}/manifest").select("file", "start")
    # Set the partition count explicitly: manifest rows are so small that AQE would coalesce them into one partition.
    return shards.repartition(max(1, shards.count())).mapInArrow(
        read_shards, _DOCUMENT_SCHEMA
    )


def read_documents(requested_docs: DataFrame, path: str) -> DataFrame:
    """Look up documents by the ``doc_id`` values in ``requested_docs``, decompressing only their frames.

    Returns the same schema as :func:`read_token_files`. Null, unknown and duplicate ids add no rows.
    """
    spark = requested_docs.sparkSession
    uri = _shards_uri(spark, path)
    # Safe to collect: one row per file, comparable to the file listing Spark keeps for any table.
    shards = (
        spark.read.parquet(f"{path}/manifest")
        .filter("last_doc_id IS NOT NULL")
        .orderBy("file")
        .toArrow()
    )
    first_doc_ids = shards["first_doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
    last_doc_ids = shards["last_doc_id"].to_numpy()

    def route_to_shards(batches: Batches) -> Batches:
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            first_shard = np.searchsorted(last_doc_ids, doc_ids)
            row_idx, shard_offset = arrays.expand_row_indices(
                np.searchsorted(first_doc_ids, doc_ids, side="right") - first_shard
            )
            yield pa.record_batch(
                {
                    "shard": first_shard[row_idx] + shard_offset,
                    "doc_id": doc_ids[row_idx],
                }
            )

    def fetch_documents(batches: Batches) -> Batches:
        for request in (row for batch in batches for row in batch.to_struct_array()):
            shard = shards.slice(request["shard"].as_py(), 1).to_pylist()[0]
            with _open_shard(uri, shard["file"]) as file:
                reader = SeekableReader(file)
                is_requested = (
                    np.isin(reader.contents["doc_id"], request["doc_ids"].values)
                    & reader.contents["has_id"]
                )
                yield from _read_document_batches(
                    reader, np.flatnonzero(is_requested), shard["start"]
                )

    requests = (
        requested_docs.select(document_id())
        .dropna()
        .mapInArrow(route_to_shards, "shard bigint, doc_id bigint")
    )
    return (
        requests.groupBy("shard")
        .agg(collect_set("doc_id").alias("doc_ids"))
        .mapInArrow(fetch_documents, _DOCUMENT_SCHEMA)
    )


def _shards_uri(spark: SparkSession, path: str) -> str:
    return Folder(spark, f"{path}/shards").arrow_uri


def _open_shard(uri: str, file_name: str) -> pa.NativeFile:
    filesystem, folder = fs.FileSystem.from_uri(uri)
    return filesystem.open_input_file(f"{folder}/{file_name}")


def _iter_documents(encoded: EncodedBatches) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch, ids, bounds in encoded:
        yield from zip(
            batch["doc_id"].to_pylist(), np.split(ids, bounds[1:-1]), strict=True
        )


def _fill_shard(
    writer: SeekableWriter,
    documents: Iterator[tuple[int | None, np.ndarray]],
    shard_tokens: int,
) -> dict:
    """Write documents until the shard is full, close it, and return its statistics for the manifest."""
    doc_ids, n_tokens = [], 0
    for doc_id, ids in documents:
        writer.add(doc_id, ids)
        doc_ids.append(doc_id)
        n_tokens += len(ids)
        if n_tokens >= shard_tokens or len(doc_ids) == _MAX_SHARD_DOCS:
            break
    writer.close()
    return {
        "first_doc_id": doc_ids[0],
        "last_doc_id": doc_ids[-1],
        "n_docs": len(doc_ids),
        "n_tokens": n_tokens,
    }


def _read_document_batches(
    reader: SeekableReader, positions: np.ndarray, shard_start: int
) -> Batches:
    n_tokens = reader.contents["n_tokens"].astype(np.int64)
    starts = shard_start + arrays.lengths_to_bounds(n_tokens)
    batch_starts = np.flatnonzero(
        arrays.find_group_starts(np.cumsum(n_tokens[positions]) // _TOKENS_PER_BATCH)
    )
    for indices in np.split(positions, batch_starts)[1:]:
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    reader.contents["doc_id"][indices],
                    mask=~reader.contents["has_id"][indices],
                ),
                "start": starts[indices],
                "n_tokens": n_tokens[indices],
                "ids": arrays.to_binary_array(
                    np.concatenate(list(reader.read(indices))),
                    arrays.lengths_to_bounds(n_tokens[indices]),
                ),
            }
        )
