"""Near-duplicate document clustering with ProbMinHash: sketching, LSH banding, verification, connected components.

Candidate pairs within a bucket are never enumerated. Exact duplicates are collapsed first. Each bucket is then merged
into the group of its most central document, the pivot, and a task verifies the similarity edges within each group.
Groups too large for one task are split into blocks that each contain the pivot, which connects nearly all members.
If many remain unresolved, as with a second cluster of variants, they are regrouped under a new pivot. The last few
that could still have an edge are replicated to the other blocks, so no edge is lost regardless of group size.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    expr,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    when,
    xxhash64,
)

from daybook.llm import arrays
from daybook.llm.arrays import Batches
from daybook.llm.corpus import broadcast_if_small, select_texts
from daybook.llm.probminhash import TOLERANCE, WeightedSets, shingle_hashes
from daybook.operators.components import find_connected_components
from daybook.skew import skew_join
from daybook.sources.scratch import materialize

BANDS = 32
# Probability that two documents exactly at the threshold share no band. It falls quickly above the threshold.
MISS_RATE = 1e-4

# Fixed per-document overhead that counts toward a block's size, in addition to the document's shingles.
_DOCUMENT_COST = 256
# Run another pass with new pivots if the average replication factor of the blocks would otherwise exceed this.
_MAX_VISITS_PER_PASS = 3
# Stop reassigning pivots once a pass leaves more than this fraction of the members unresolved.
_STALL_RATIO = 0.9


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    block_shingles: int = 1 << 16,
) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id`` (the minimum id in its connected component) and a ``kept`` flag.

    Two documents share an edge if the probability Jaccard similarity of their full-text shingles is at least
    ``threshold``. Case and whitespace are ignored. A text shorter than a shingle matches only the same words, and all
    null, empty and blank texts form one cluster. Rows that share an id are one document, matched on each of its
    texts; rows with a null id are excluded. ``block_shingles`` sets the size of a comparison block and does not
    affect the result.
    """
    texts = select_texts(docs).filter("doc_id IS NOT NULL")
    sketches = materialize(
        _compute_sketches(texts, shingle_words, rows_per_band(threshold)), "sketches"
    )
    unique_sketches = sketches.groupBy("fingerprint", "buckets", "cost").agg(
        F.min("doc_id").alias("doc_id")
    )
    members = materialize(
        _assign_blocks(_build_pivot_groups(unique_sketches), block_shingles), "members"
    )
    candidates = texts.join(
        broadcast_if_small(members.select("doc_id")), "doc_id", "left_semi"
    ).distinct()
    shingles = materialize(_compute_shingles(candidates, shingle_words), "shingles")

    canonical_ids = sketches.groupBy("fingerprint").agg(F.min("doc_id").alias("root"))
    exact_matches = skew_join(
        sketches.select("fingerprint", "doc_id"), canonical_ids, ["fingerprint"]
    )

    verified = _verify_candidate_links(members, shingles, threshold, block_shingles)
    edges = (
        df.selectExpr("doc_id AS a", "root AS b") for df in (exact_matches, *verified)
    )
    roots = find_connected_components(
        reduce(lambda acc, df: acc.union(df), edges)
    ).withColumnRenamed("node", "doc_id")
    clusters = sketches.select("doc_id").distinct().join(roots, "doc_id", "left")
    return clusters.selectExpr(
        "doc_id", "coalesce(root, doc_id) AS class_id", "root IS NULL AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep one unmodified row per cluster from :func:`cluster_near_duplicates`, choosing the minimum document id.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id belong to no cluster,
    so they are only deduplicated by exact text.
    """
    duplicate_ids = (
        cluster_near_duplicates(docs, threshold, shingle_words)
        .filter("NOT kept")
        .select("doc_id")
    )
    rows = docs.select(struct("*").alias("row"), "doc_id")
    rows = rows.join(
        broadcast_if_small(materialize(duplicate_ids, "dropped")), "doc_id", "left_anti"
    )
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return rows.select("row.*")
    doc_window = Window.partitionBy(
        "doc_id", when(isnull("doc_id"), sha2("row.text", 256))
    )
    row_number = F.row_number().over(doc_window.orderBy("row.text"))
    return rows.withColumn("place", row_number).filter("place = 1").select("row.*")


def rows_per_band(threshold: float) -> int:
    """Return the largest band size that satisfies ``MISS_RATE``, since larger bands produce fewer false positives."""
    min_collision_prob = 1 - MISS_RATE ** (1 / BANDS)
    if not min_collision_prob <= threshold <= 1:
        raise ValueError(
            f"the threshold must be between {min_collision_prob:.2f} and 1"
        )
    return math.floor(math.log(min_collision_prob) / math.log(min(threshold, 0.9)))


def _compute_sketches(
    texts: DataFrame, shingle_words: int, band_size: int
) -> DataFrame:
    """Compute each text's exact-duplicate fingerprint, its LSH bucket in each band, and its cost in a block."""

    def sketch_batches(batches: Batches) -> Batches:
        multipliers = arrays.splitmix64(np.arange(1, BANDS * band_size + 1)) | 1
        for batch in arrays.split_batches(batches):
            shingles, bounds = shingle_hashes(batch["text"], shingle_words)
            signatures = WeightedSets.of(shingles, bounds).signatures(BANDS * band_size)
            buckets = (
                (signatures * multipliers)
                .reshape(-1, band_size)
                .sum(axis=1)
                .view(np.int64)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": [
                        xxhash.xxh3_128_digest(hashes)
                        for hashes in np.split(shingles, bounds[1:-1])
                    ],
                    "buckets": arrays.to_list_array(
                        buckets, np.arange(len(bounds)) * BANDS
                    ),
                    "cost": np.diff(bounds) + _DOCUMENT_COST,
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id bigint, fingerprint binary, buckets array<bigint>, cost bigint",
    )


def _compute_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batches(batches: Batches) -> Batches:
        for batch in arrays.split_batches(batches):
            shingles = arrays.to_list_array(
                *shingle_hashes(batch["text"], shingle_words)
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingles})

    return texts.mapInArrow(shingle_batches, "doc_id bigint, shingles array<bigint>")


def _build_pivot_groups(unique_sketches: DataFrame) -> DataFrame:
    """Return ``pivot``, ``doc_id`` and ``cost`` rows such that any two documents that share a bucket share a pivot.

    A bucket's pivot is the member with the largest total bucket size. Among variants of one text, that member is
    closest to all others and is the pivot of most of their buckets, so each document belongs to few groups.
    """
    entries = unique_sketches.select(
        "doc_id", "cost", explode("buckets").alias("bucket")
    )
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    centrality = F.sum("size").over(Window.partitionBy("doc_id"))
    collisions = materialize(
        skew_join(entries, sizes, ["bucket"]).withColumn("centrality", centrality),
        "buckets",
    )
    pivots = collisions.groupBy("bucket").agg(
        expr("min_by(doc_id, struct(-centrality, doc_id)) AS pivot")
    )
    return (
        skew_join(collisions, pivots, ["bucket"])
        .groupBy("pivot", "doc_id")
        .agg(F.max("cost").alias("cost"))
    )


def _assign_blocks(groups: DataFrame, block_shingles: int) -> DataFrame:
    """Add each group's number of ``blocks`` and each member's ``block``, replicating the pivot to every block."""
    partitioned = _hash_partition_members(groups, block_shingles, "block", "blocks")
    block_ids = when(col("doc_id") == col("pivot"), _index_range("blocks")).otherwise(
        array("block")
    )
    return partitioned.withColumn("block", explode(block_ids)).repartition(
        "pivot", "block"
    )


def _hash_partition_members(
    members: DataFrame, block_shingles: int, partition_col: str, count_col: str
) -> DataFrame:
    num_partitions = least(ceil(F.sum("cost") / block_shingles), ceil(F.count("*") / 2))
    with_counts = skew_join(
        members,
        members.groupBy("pivot").agg(num_partitions.alias(count_col)),
        ["pivot"],
    )
    return with_counts.withColumn(
        partition_col, pmod(xxhash64("pivot", "doc_id"), col(count_col))
    )


def _verify_candidate_links(
    members: DataFrame, shingles: DataFrame, threshold: float, block_shingles: int
) -> Iterator[DataFrame]:
    """Yield ``doc_id``/``root`` DataFrames whose union has the same connectivity as the edges within the groups."""
    prev_remaining = math.inf
    while True:
        block_roots = materialize(
            _assign_component_roots(members, shingles, ["pivot", "block"], threshold),
            "links",
        )
        yield block_roots
        unresolved = materialize(
            _find_unresolved_members(block_roots.filter("blocks > 1"), threshold),
            "unsettled",
        )
        if unresolved.isEmpty():
            return
        unresolved = materialize(
            _find_unresolved_members(
                _drop_isolated_members(unresolved, shingles, threshold), threshold
            ),
            "unsettled",
        )
        remaining, replicated_rows = _estimate_workload(unresolved, block_shingles)
        if (
            replicated_rows <= _MAX_VISITS_PER_PASS * remaining
            or remaining > _STALL_RATIO * prev_remaining
        ):
            break
        members = materialize(
            _assign_blocks(_reassign_pivots(unresolved), block_shingles), "members"
        )
        prev_remaining = remaining
    if remaining:
        replicated = _visits(unresolved, block_shingles)
        yield materialize(
            _assign_component_roots(
                replicated, shingles, ["pivot", "block", "party"], threshold
            ),
            "links",
        )


def _find_unresolved_members(split_groups: DataFrame, threshold: float) -> DataFrame:
    """Return the members whose edges could still merge two clusters: outliers and their potential neighbors.

    An outlier is a member not connected to the pivot within its block. By the triangle inequality, a member has no
    edge to an outlier if it is closer to the pivot by more than ``1 - threshold``.
    """
    outlier_distances = (
        split_groups.filter("root != pivot")
        .groupBy("pivot")
        .agg(F.min("distance").alias("nearest_stray"))
    )
    is_candidate = (
        col("nearest_stray") - col("distance") <= 1 - threshold + 2 * TOLERANCE
    )
    return (
        skew_join(split_groups, outlier_distances, ["pivot"])
        .filter(is_candidate)
        .drop("nearest_stray")
    )


def _drop_isolated_members(
    members: DataFrame, shingles: DataFrame, threshold: float
) -> DataFrame:
    """Drop members with more than ``1 - threshold`` of their weight on shingles that no other member has.

    They cannot have an edge here. Pruning them avoids comparing many distinct documents that only share boilerplate.
    """
    member_shingles = shingles.join(
        members.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    postings = member_shingles.selectExpr(
        "doc_id", "1 / size(shingles) AS weight", "explode(shingles) AS shingle"
    )
    shingle_stats = postings.groupBy("shingle").agg(
        expr("min(doc_id) AS doc_id"), expr("max(doc_id) AS last"), F.sum("weight")
    )
    unshared_weights = (
        shingle_stats.filter("doc_id = last")
        .groupBy("doc_id")
        .agg(F.sum("sum(weight)").alias("weight"))
    )
    isolated = unshared_weights.filter(col("weight") > 1 - threshold + TOLERANCE)
    # Weights are normalized per text, so the bound does not hold for an id with multiple texts.
    isolated = isolated.join(
        shingles.groupBy("doc_id").count().filter("count > 1"), "doc_id", "left_anti"
    )
    return members.join(isolated, "doc_id", "left_anti")


def _estimate_workload(unresolved: DataFrame, block_shingles: int) -> tuple[int, int]:
    """Return the unresolved member count and the estimated row count after replicating them per outlier partition."""
    num_partitions = ceil(
        expr("sum(cost) FILTER (WHERE root != pivot)") / block_shingles
    ).alias("parties")
    groups = unresolved.groupBy("pivot").agg(
        F.count("*").alias("members"), num_partitions
    )
    return groups.selectExpr(
        "coalesce(sum(members), 0)", "coalesce(sum(members * parties), 0)"
    ).first()


def _reassign_pivots(unresolved: DataFrame) -> DataFrame:
    """Make an outlier each group's new pivot. One picked by hash is most likely from the largest remaining cluster."""
    new_pivots = (
        unresolved.filter("root != pivot")
        .groupBy("pivot")
        .agg(expr("min_by(doc_id, xxhash64(doc_id)) AS next"))
    )
    regrouped = skew_join(unresolved, new_pivots, ["pivot"]).groupBy(
        col("next").alias("pivot"), "doc_id"
    )
    return regrouped.agg(F.max("cost").alias("cost"))


def _visits(unresolved: DataFrame, block_shingles: int) -> DataFrame:
    """Replicate unresolved members to pair every block with each partition (``party``) of its group's outliers."""
    outliers = (
        unresolved.filter("root != pivot")
        .select("pivot", "doc_id", "cost", "blocks")
        .distinct()
    )
    partitioned = _hash_partition_members(outliers, block_shingles, "party", "parties")
    outlier_replicas = partitioned.select(
        "pivot", explode(_index_range("blocks")).alias("block"), "party", "doc_id"
    )
    with_counts = skew_join(
        unresolved, partitioned.select("pivot", "parties").distinct(), ["pivot"]
    )
    member_replicas = with_counts.select(
        "pivot", "block", explode(_index_range("parties")).alias("party"), "doc_id"
    )
    return outlier_replicas.union(member_replicas).distinct()


def _assign_component_roots(
    members: DataFrame, shingles: DataFrame, group_cols: list[str], threshold: float
) -> DataFrame:
    """Add the ``root`` of each member's connected component within its group. The pivot is its component's root.

    Members of a multi-block group also get their ``distance`` to the pivot. If the pivot's id has multiple texts,
    all distances are 0, so no edge is pruned.
    """

    def label_components(table: pa.Table) -> pa.Table:
        doc_ids = table["doc_id"].to_numpy()
        is_pivot = doc_ids == table["pivot"].to_numpy()
        table = table.take(np.lexsort([doc_ids, ~is_pivot]))
        shingle_lists = table["shingles"].combine_chunks()
        sets = WeightedSets.of(
            shingle_lists.flatten().to_numpy(),
            arrays.lengths_to_bounds(pc.list_value_length(shingle_lists).to_numpy()),
        )
        is_split = "blocks" in table.column_names and table["blocks"][0].as_py() > 1
        distances = (
            sets.distances_to_first()
            if is_split and is_pivot.sum() == 1
            else np.zeros(len(table))
        )
        with_roots = table.drop_columns("shingles").append_column(
            "root", table["doc_id"].take(sets.components(threshold))
        )
        return with_roots.append_column("distance", pa.array(distances))

    schema = ", ".join(
        [
            *(f"`{column}` bigint" for column in members.columns),
            "root bigint",
            "distance double",
        ]
    )
    return (
        skew_join(members, shingles, ["doc_id"])
        .groupBy(*group_cols)
        .applyInArrow(label_components, schema)
    )


def _index_range(count: str) -> Column:
    return sequence(lit(0).cast("bigint"), col(count) - 1)
