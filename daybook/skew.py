"""Join and deduplication helpers for skewed data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def skew_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    nulls_match: bool = True,
) -> DataFrame:
    """Equi-join two DataFrames so that AQE can always split a hot key in ``left_df``. Null-safe by default.

    Spark splits a skewed join only if both sides come directly from a shuffle and no downstream operator relies
    on its partitioning. A plain join therefore sends a hot key to one task whenever ``right_df`` was just grouped
    by the join key, or the result is grouped by it next. A null-safe join partitions by derived key expressions,
    which avoids both cases. Spark still uses a broadcast join if runtime statistics show that one side is small.

    ``nulls_match=False`` is for an integer key and uses its bitwise complement as the derived expression. The key
    remains a single integer, which Spark broadcasts in a compact hash table, whereas a null-safe key allocates
    a full memory page regardless of row count.
    """
    key_aliases = {column: f"other_{column}" for column in on}
    equality_template = "{} <=> {}" if nulls_match else "~{} = ~{}"
    join_condition = expr(
        " AND ".join(
            equality_template.format(*key_pair) for key_pair in key_aliases.items()
        )
    )
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def deduplicate(df: DataFrame, id_column: str) -> DataFrame:
    """Remove duplicate rows, assuming that rows with the same ID are identical.

    In batch mode, partial hash aggregation removes duplicates before the shuffle, however many there are.
    In streaming mode, rows are deduplicated by ``id_column``, so only the IDs are kept in state.
    """
    return df.dropDuplicates([id_column]) if df.isStreaming else df.distinct()
