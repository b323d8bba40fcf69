"""Training load over time. Both public functions expect a gap-free daily calendar and treat null load as a rest day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    datediff,
    expr,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from daybook.operators.days import PERSON_DAY_KEY
from daybook.operators.timeline import daily_window

# Exponential decay time constants for fitness and fatigue, in days.
DECAY_DAYS = {"fitness": 42, "fatigue": 7}

_ROLLING_LOADS = {"volume": "volume_kg", "cardio": "cardio_min"}

# Small enough that the inverse decay factor over a full block stays far from overflowing a double.
_BLOCK_DAYS = 512


def rolling_training_load(days: DataFrame) -> DataFrame:
    """Compute 7-day and 28-day lifting and cardio loads and their acute:chronic ratio, which is 1 for a steady load."""

    def rolling_sum(column: str, window_days: int) -> Column:
        return F.sum(coalesce(column, lit(0.0))).over(
            daily_window().rowsBetween(1 - window_days, 0)
        )

    has_four_weeks = row_number().over(daily_window()) >= 28
    metrics = {}
    for name, column in _ROLLING_LOADS.items():
        load_7d = rolling_sum(column, 7)
        load_28d = rolling_sum(column, 28)
        ratio = when(has_four_weeks, try_divide(4 * load_7d, load_28d))
        metrics |= {
            f"{name}_7d": load_7d,
            f"{name}_28d": load_28d,
            f"{name}_ratio": ratio,
        }
    return days.withColumns(metrics).select(*PERSON_DAY_KEY, *metrics)


def fitness_fatigue(days: DataFrame) -> DataFrame:
    """Compute exponential moving averages (EMAs) of lifting volume over each person's full history.

    The daily recurrence unrolls into a running sum of loads divided by their decay factors, multiplied by the
    current day's factor. The sum restarts in each block of days to avoid overflow, and each day adds the
    decayed carryover from earlier blocks, so no history is truncated.
    """
    loads = days.selectExpr(
        *PERSON_DAY_KEY,
        "coalesce(volume_kg, 0D) AS load_kg",
        f"pmod(unix_date(date), {_BLOCK_DAYS}) AS day_of_block",
        f"floor(unix_date(date) / {_BLOCK_DAYS}) AS block",
    )
    block_emas = loads.withColumns(
        {name: _ema_within_block(decay_days) for name, decay_days in DECAY_DAYS.items()}
    )
    emas = (
        _add_block_carryover(name, decay_days).alias(name)
        for name, decay_days in DECAY_DAYS.items()
    )
    return block_emas.withColumn("block_ends", _collect_previous_block_ends()).select(
        *PERSON_DAY_KEY, "load_kg", *emas
    )


def _decay_factor(elapsed_days: Column | str, decay_days: int) -> Column:
    return F.pow(lit(1 - 1 / decay_days), elapsed_days)


def _ema_within_block(decay_days: int) -> Column:
    decay = _decay_factor("day_of_block", decay_days)
    block_window = Window.partitionBy("person_id", "block").orderBy("date")
    return F.sum(col("load_kg") / decay).over(block_window) * decay / decay_days


def _collect_previous_block_ends() -> Column:
    is_nonzero_block_end = expr(f"day_of_block = {_BLOCK_DAYS - 1} AND fitness != 0")
    preceding_window = daily_window().rowsBetween(Window.unboundedPreceding, -1)
    return collect_list(when(is_nonzero_block_end, struct("date", *DECAY_DAYS))).over(
        preceding_window
    )


def _add_block_carryover(column: str, decay_days: int) -> Column:
    def add_decayed(acc: Column, block_end: Column) -> Column:
        return acc + block_end[column] * _decay_factor(
            datediff("date", block_end["date"]), decay_days
        )

    return aggregate("block_ends", column, add_decayed)
