"""Drop non-matching rows before a shuffle, using a Bloom filter built from native Spark expressions.

See Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters" (2007). A key's hash selects one
64-bit block and a few bits in it, so the filter is a plain table, built by one aggregation and probed by one join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, bitwise_not, broadcast, col, expr

_BITS_PER_KEY = 4


def approximate_semi_join(
    df: DataFrame, keys: DataFrame, on: Sequence[str], n_blocks: int = 1 << 22
) -> DataFrame:
    """Return the rows of ``df`` whose join key appears in ``keys``, plus some false positives. Matching is null-safe.

    The join columns must have the same types on both sides. Rows with equal keys are kept or dropped together. The
    filter has at most ``n_blocks`` rows of two integers regardless of the number of keys, so it is always broadcast.
    At five keys per block the false positive rate is about 1%; many more keys only make the filter less selective.
    """
    hash_expr = f"xxhash64({', '.join(on)})"
    block = expr(f"pmod(shiftright({hash_expr}, {6 * _BITS_PER_KEY}), {n_blocks})")
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_expr}, {6 * i}) & 63))"
        for i in range(_BITS_PER_KEY)
    )
    bitmask = expr(" | ".join(bit_exprs))
    bloom_filter = keys.groupBy(block.alias("sieve_cell")).agg(
        bitwise_not(bit_or(bitmask)).alias("sieve_gaps")
    )
    might_contain = (block == col("sieve_cell")) & (
        bitmask.bitwiseAND(col("sieve_gaps")) == 0
    )
    # Use an inner join: Spark would push a semi-join below the key's projection and recompute the key many times.
    return df.join(broadcast(bloom_filter), might_contain).drop(*bloom_filter.columns)
