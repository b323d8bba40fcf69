"""Cluster people into segments by their daily habits."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, avg, col, count, expr, least, lit

from daybook.operators.expectations import null_if_out_of_range
from daybook.sources.scratch import materialize

HABIT_COLUMNS = ("sleep_h", "resting_hr", "steps", "energy")


def habit_segments(
    wellbeing: DataFrame, num_segments: int = 4, min_days: int = 7, seed: int = 1
) -> DataFrame:
    """Run k-means on the standardised habit means of people with at least ``min_days`` valid values per habit."""
    mean_cols = [f"mean_{habit}" for habit in HABIT_COLUMNS]
    profiles = (
        wellbeing.groupBy("person_id")
        .agg(
            *(
                avg(null_if_out_of_range(habit)).alias(f"mean_{habit}")
                for habit in HABIT_COLUMNS
            ),
            least(
                *(count(null_if_out_of_range(habit)) for habit in HABIT_COLUMNS)
            ).alias("fewest_days"),
        )
        .filter(col("fewest_days") >= min_days)
        .drop("fewest_days")
    )
    population_stats = Observation()
    moments = (
        expr(f"array(avg({c}), if(min({c}) < max({c}), stddev_pop({c}), 0)) AS {c}")
        for c in mean_cols
    )
    people = materialize(profiles.observe(population_stats, *moments), "habits")
    # k-means would fail on empty input or identical profiles, so assign a single segment.
    if not any(stddev for _, stddev in population_stats.get.values()):
        return people.withColumn("segment", lit(0))

    feature_vector = array_to_vector(
        array(*(_standardise(c, *population_stats.get[c]) for c in mean_cols))
    )
    dataset = people.withColumn("features", feature_vector)
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.02, predictionCol="segment"
    ).fit(dataset)
    return model.transform(dataset).drop("features")


def _standardise(column: str, mean: float, stddev: float) -> Column:
    return (col(column) - mean) / stddev if stddev else lit(0.0)
