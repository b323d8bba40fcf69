"""Fuzzy matching of misspelt exercise names to their canonical spelling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    length,
    monotonically_increasing_id,
)

from daybook.operators.components import find_connected_components
from daybook.skew import skew_join
from daybook.sources.scratch import materialize

# Shorter names, such as 'row' and 'rdl', differ by design rather than by typo.
MIN_LENGTH = 4


def exercise_name_groups(sets: DataFrame) -> DataFrame:
    """Map each name to the most frequent name in its connected component of single-character edits."""
    name_counts = sets.groupBy("exercise").agg(count("*").alias("set_rows"))
    # Materialize so the generated ids stay stable across task retries.
    names = materialize(
        name_counts.withColumn("node", monotonically_increasing_id()), "exercise-names"
    )
    members = names.join(
        find_connected_components(_one_edit_links(names)), "node", "left"
    ).withColumn("root", coalesce("root", "node"))
    groups = members.groupBy("root").agg(
        expr("min_by(exercise, (-set_rows, exercise)) AS usual_name"),
        count("*").alias("group_names"),
    )
    return skew_join(members, groups, ["root"]).select(
        "exercise", "set_rows", "usual_name", "group_names"
    )


def _one_edit_links(names: DataFrame) -> DataFrame:
    """Build edges that connect names at edit distance 1 without an all-pairs comparison.

    Two distinct names are one edit apart if and only if they share a prefix and suffix around a gap of zero
    or one characters. That pair is the blocking key: each name is linked to the lowest node id in its block.
    Prefixes and suffixes are hashed with a running XOR, so the cost per name is linear in its length.
    Each candidate edge is then verified with the Levenshtein distance of the actual names.
    """
    chars = names.filter(length("exercise") >= MIN_LENGTH).selectExpr(
        "node", "array_append(split(exercise, ''), NULL) AS letters"
    )
    char_hashes = chars.selectExpr(
        "node", "size(letters) AS size", "posexplode(letters) AS (gap, letter)"
    ).selectExpr(
        "node",
        "gap",
        "nvl2(letter, xxhash64(gap, letter), 0) AS from_start",
        "nvl2(letter, xxhash64(size - gap, letter), 0) AS from_end",
    )
    affix_hashes = char_hashes.selectExpr(
        "node",
        "from_end",
        "from_start ^ bit_xor(from_start) OVER (PARTITION BY node ORDER BY gap) AS before",
        "bit_xor(from_end) OVER (PARTITION BY node ORDER BY gap DESC) AS rest",
    )
    blocking_keys = affix_hashes.selectExpr(
        "node", "before", "explode(array(rest, rest ^ from_end)) AS after"
    )
    min_node = F.min("node").over(Window.partitionBy("before", "after"))
    edges = (
        blocking_keys.select(col("node").alias("a"), min_node.alias("b"))
        .filter("a != b")
        .distinct()
    )
    for endpoint in ("a", "b"):
        edges = skew_join(
            edges,
            names.selectExpr(f"node AS {endpoint}", f"exercise AS name_{endpoint}"),
            [endpoint],
        )
    return edges.filter("levenshtein(name_a, name_b, 1) = 1").select("a", "b")
