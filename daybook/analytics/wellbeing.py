"""Next-morning wellbeing analytics and resting heart rate alerts, all computed from the daily table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    size,
    unix_date,
    when,
)

from daybook.functions.numbers import clip, array_median, zero_if_tiny
from daybook.journal import RATINGS
from daybook.operators.days import PERSON_DAY_KEY
from daybook.operators.expectations import null_if_out_of_range
from daybook.operators.timeline import NEXT_RATINGS

# Daily metrics that may affect next-morning ratings. For the training metrics, null means no training was done.
PREDICTOR_COLUMNS = (
    "kcal",
    "protein_g",
    "carbs_g",
    "fat_g",
    "volume_kg",
    "cardio_min",
    "steps",
    "sleep_h",
)
_ZERO_FILL_COLUMNS = ["volume_kg", "cardio_min"]


def next_day_by_status(daily: DataFrame) -> DataFrame:
    """Compute mean next-morning ratings by plan status and food status, with subtotals labelled ``all``."""
    status_columns = ("plan_status", "food_status")
    # Pre-aggregate per person to reduce the number of rows the cube expands.
    person_totals = (
        _null_implausible_outcomes(daily)
        .groupBy("person_id", *status_columns)
        .agg(
            count("*").alias("days"),
            *(F.sum(name).alias(f"{name}_total") for name in NEXT_RATINGS),
            *(count(name).alias(f"{name}_days") for name in NEXT_RATINGS),
        )
    )
    groups = person_totals.cube(*status_columns).agg(
        F.sum("days").alias("days"),
        count_distinct("person_id").alias("people"),
        F.sum("next_energy_days").alias("rated_days"),
        *(
            expr(f"try_divide(sum({name}_total), sum({name}_days)) AS mean_{name}")
            for name in NEXT_RATINGS
        ),
    )
    return groups.fillna("all", list(status_columns))


def outcome_correlations(daily: DataFrame, min_pairs: int = 10) -> DataFrame:
    """Compute the Pearson correlation of each predictor with each outcome per person; null if either is constant."""

    def build_stack_expr(
        columns: tuple[str, ...], name_column: str, value_column: str
    ) -> str:
        # Unlike unpivot, a generator keeps the rows partitioned by person, so grouping needs no shuffle.
        stack_args = ", ".join(f"'{column}', double({column})" for column in columns)
        return f"stack({len(columns)}, {stack_args}) AS ({name_column}, {value_column})"

    pairs = (
        _null_implausible_outcomes(daily.fillna(0.0, _ZERO_FILL_COLUMNS))
        .selectExpr(
            "person_id",
            *PREDICTOR_COLUMNS,
            build_stack_expr(NEXT_RATINGS, "outcome", "y"),
        )
        .filter("y IS NOT NULL")
        .selectExpr(
            "person_id",
            build_stack_expr(PREDICTOR_COLUMNS, "driver", "x"),
            "outcome",
            "y",
        )
        .filter("x IS NOT NULL")
    )
    pearson = clip(
        expr("try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"), -1.0, 1.0
    )
    # Floating-point error can give a constant column a tiny nonzero variance, so compare min and max instead.
    coefficient = when(expr("min(x) < max(x) AND min(y) < max(y)"), pearson)
    correlations = pairs.groupBy("person_id", "driver", "outcome").agg(
        count("*").alias("pairs"), zero_if_tiny(coefficient).alias("correlation")
    )
    return correlations.filter(col("pairs") >= min_pairs)


def resting_hr_alerts(
    daily: DataFrame,
    min_increase_bpm: float = 7,
    baseline_days: int = 28,
    min_readings: int = 7,
) -> DataFrame:
    """Return days when resting heart rate is at least ``min_increase_bpm`` above the trailing median."""
    readings = daily.withColumn(
        "resting_hr", null_if_out_of_range("resting_hr")
    ).filter("resting_hr IS NOT NULL")
    baseline_window = (
        Window.partitionBy("person_id")
        .orderBy(unix_date("date"))
        .rangeBetween(-baseline_days, -1)
    )
    with_baseline = readings.withColumn(
        "recent", collect_list("resting_hr").over(baseline_window)
    ).select(
        *PERSON_DAY_KEY,
        "resting_hr",
        array_median("recent").alias("baseline_hr"),
        size("recent").cast("bigint").alias("baseline_days"),
        "sleep_h",
        "energy",
        "plan_status",
    )
    return with_baseline.filter(
        f"baseline_days >= {min_readings} AND resting_hr >= baseline_hr + {min_increase_bpm}"
    )


def _null_implausible_outcomes(daily: DataFrame) -> DataFrame:
    return daily.withColumns(
        {
            f"next_{rating}": null_if_out_of_range(f"next_{rating}", like=rating)
            for rating in RATINGS
        }
    )
