"""A strength index that is comparable across people who do different exercises.

The logarithm of a person's best lift is modelled as the global mean plus a person effect plus an exercise
effect, fitted by ridge regression with penalty 1. Given the exercise effects, each person's effect is a
shrunken mean, so only the exercise effects have to be solved for. That linear system is solved by conjugate
gradients with every vector stored in a DataFrame, so neither people nor exercises need to fit on one machine.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, log

from daybook.analytics.strength import filter_plausible_weighted_sets
from daybook.functions.training import one_rep_max
from daybook.skew import skew_join
from daybook.sources.scratch import materialize


@dataclass(frozen=True)
class _SolverState:
    """Solver vectors (one row per exercise) and the three scalars that control the next iteration."""

    vectors: DataFrame
    residual_norm: float
    curvature: float
    error_bound: float


def lifter_strength_index(sets: DataFrame, tolerance: float = 0.004) -> DataFrame:
    """Estimate each lifter's strength as a multiple of the average, within ``tolerance`` of the optimum in log space."""
    best_lifts = (
        filter_plausible_weighted_sets(sets)
        .groupBy("person_id", "exercise")
        .agg(log(F.max(one_rep_max())).alias("y"))
    )
    observation = Observation()
    materialized = materialize(
        best_lifts.observe(observation, avg("y").alias("mean")), "best-lifts"
    )
    pairs = materialized.withColumn("y", col("y") - (observation.get["mean"] or 0.0))
    return (
        skew_join(pairs, _solve_exercise_effects(pairs, tolerance), ["exercise"])
        .groupBy("person_id")
        .agg(
            count("*").alias("exercises"),
            expr("exp(sum(y - effect) / (count(*) + 1)) AS strength_index"),
        )
    )


def _solve_exercise_effects(pairs: DataFrame, tolerance: float) -> DataFrame:
    """Solve by Jacobi-preconditioned conjugate gradients in single-reduction form (Chronopoulos and Gear, 1989)."""
    equations = (
        _with_person_effect(pairs, pairs.withColumnRenamed("y", "value"))
        .groupBy("exercise")
        .agg(
            expr("count(*) + 1 AS weight"),
            expr("count(*) + 1 - sum(shrinkage) AS diagonal"),
            expr("1 + sum(shrinkage) AS row_sum"),
            expr("sum(y - person_effect) AS residual"),
        )
        .selectExpr("*", "0D AS effect", "0D AS direction", "0D AS direction_image")
    )
    state = _apply_system_matrix(pairs, materialize(equations, "exercise-effects"))
    previous_norm, step_size = float("inf"), 1.0
    while state.error_bound > tolerance:
        momentum = state.residual_norm / previous_norm
        step_size = state.residual_norm / (
            state.curvature - momentum * state.residual_norm / step_size
        )
        previous_norm = state.residual_norm
        state = _apply_system_matrix(
            pairs, _update_solver_vectors(state.vectors, momentum, step_size)
        )
    return state.vectors.select("exercise", "effect")


def _with_person_effect(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join the shrunken mean of each person's values onto their person-exercise pairs."""
    person_effects = values.groupBy("person_id").agg(
        expr("sum(value) / (count(*) + 1) AS person_effect"),
        expr("1 / (count(*) + 1) AS shrinkage"),
    )
    return skew_join(pairs, person_effects, ["person_id"])


def _apply_system_matrix(pairs: DataFrame, vectors: DataFrame) -> _SolverState:
    """Multiply the preconditioned residual (``probe``) by the system matrix in one pass over the pairs.

    The matrix has positive row sums and no positive off-diagonal entries. The error in every exercise effect,
    and hence in every person effect, is therefore bounded by ``max(abs(residual) / row_sum)``.
    """
    preconditioned = vectors.withColumn("probe", expr("residual / diagonal"))
    values = skew_join(
        pairs, preconditioned.selectExpr("exercise", "probe AS value"), ["exercise"]
    )
    effect_sums = (
        _with_person_effect(pairs, values)
        .groupBy("exercise")
        .agg(F.sum("person_effect").alias("absorbed"))
    )
    product = preconditioned.join(effect_sums, "exercise").withColumn(
        "probe_image", expr("weight * probe - absorbed")
    )
    observation = Observation()
    observed = product.drop("absorbed").observe(
        observation,
        expr("sum(residual * probe) AS residual_norm"),
        expr("sum(probe_image * probe) AS curvature"),
        expr("coalesce(max(abs(residual) / row_sum), 0D) AS error_bound"),
    )
    return _SolverState(materialize(observed, "exercise-effects"), **observation.get)


def _update_solver_vectors(
    vectors: DataFrame, momentum: float, step_size: float
) -> DataFrame:
    direction = col("probe") + momentum * col("direction")
    direction_image = col("probe_image") + momentum * col("direction_image")
    return vectors.withColumns(
        {
            "direction": direction,
            "direction_image": direction_image,
            "effect": col("effect") + step_size * direction,
            "residual": col("residual") - step_size * direction_image,
        }
    )
