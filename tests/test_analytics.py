"""Brute-force and extreme-input tests for analytics that need more validation than a SQL comparison."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from daybook import schemas
from daybook.analytics import (
    exercise_names,
    load,
    meals,
    population,
    strength,
    strength_index,
)
from daybook.operators.components import find_connected_components
from tests.support import assert_same_rows, frame, rows

DAY = date(2026, 3, 2)
SETS_SCHEMA = {
    "person_id": "bigint",
    "date": "date",
    "exercise": "string",
    "weight_kg": "double",
    "reps": "int",
}


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((1999, leaf) for leaf in range(1000, 1100)),
        (5000, 5000),
    ]
    roots = dict(
        rows(
            find_connected_components(
                frame(spark, edges, {"a": "bigint", "b": "bigint"})
            )
        )
    )
    assert roots == dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(1001, 1100), 1999], 1000
    )


def test_names_within_edit_distance_one_are_grouped_transitively(spark):
    long_name = "xyż" * 33_333
    canonical_names = {
        **dict.fromkeys(["squat", "sqat", "squad", "squads", "sqą🙂", "sqąt"], "squat"),
        **{name: name for name in ["row", "rows", "bow", "press", "rpess", ""]},
        **dict.fromkeys([long_name + "a", long_name + "b"], long_name + "a"),
    }
    sets_df = frame(
        spark, [{"exercise": name} for name in [*canonical_names, "squat"]], SETS_SCHEMA
    )
    assert (
        dict(
            rows(exercise_names.exercise_name_groups(sets_df), "exercise", "usual_name")
        )
        == canonical_names
    )


def test_strength_index_matches_direct_solution_within_tolerance(spark):
    rng = random.Random(1)
    num_people, num_lifts = 60, 25
    weights = {
        (person_id, lift): rng.uniform(5, 40)
        * (1 + lift % 7)
        * (1.4 if person_id % 2 else 1)
        for person_id in range(num_people)
        for lift in (
            range(num_lifts)
            if person_id == 0
            else rng.sample(range(person_id % 2, num_lifts, 2), rng.randint(1, 9))
        )
    }
    sets = [
        (person_id, DAY, f"lift {lift}", kg, 15)
        for (person_id, lift), kg in weights.items()
    ]
    excluded_sets = [
        (99, DAY, "lift 0", 401.0, 5),
        (99, DAY, "lift 0", 0.0, 5),
        (1, DAY, "lift 1", 390.0, 101),
    ]
    excluded_sets += [(99, DAY, "lift 0", None, 5), (99, DAY, "lift 0", None, None)]

    design = np.zeros((len(weights), num_people + num_lifts))
    for row, (person_id, lift) in enumerate(weights):
        design[row, [person_id, num_people + lift]] = 1
    y = np.log(1.5 * np.array(list(weights.values())))
    effects = np.linalg.solve(
        design.T @ design + np.eye(num_people + num_lifts), design.T @ (y - y.mean())
    )

    actual = rows(
        strength_index.lifter_strength_index(
            frame(spark, sets + sets[:9] + excluded_sets, SETS_SCHEMA)
        )
    )
    assert [row[:2] for row in actual] == list(
        enumerate(design[:, :num_people].sum(axis=0))
    )
    assert np.log([row[2] for row in actual]) == pytest.approx(
        effects[:num_people], abs=0.004
    )


@pytest.mark.parametrize(
    ("sets", "expected"), [([], []), ([(1, DAY, "squat", 60.0, 5)], [(1, 1, 1.0)])]
)
def test_strength_index_handles_empty_and_single_row_input(spark, sets, expected):
    assert (
        rows(strength_index.lifter_strength_index(frame(spark, sets, SETS_SCHEMA)))
        == expected
    )


def test_leaderboard_includes_all_ties_for_tenth_place(spark):
    weights = [*range(200, 191, -1), 100, 100, 100, 50]
    sets = [
        (person_id, DAY, "squat", float(kg), 5) for person_id, kg in enumerate(weights)
    ] + [(1, DAY, "rare", 9.0, 5)]
    leaderboard_df = strength.exercise_leaderboard(frame(spark, sets, SETS_SCHEMA), DAY)
    assert rows(leaderboard_df, "place", "lifters") == [
        (rank, 13) for rank in [*range(1, 10), 10, 10, 10]
    ]


def test_fitness_fatigue_matches_recurrence_over_decades(spark):
    rng = random.Random(1)
    days = []
    expected = []
    fitness = 0.0
    fatigue = 0.0
    for offset in range(12_000):
        day = date(1960, 1, 1) + timedelta(offset)
        volume = None if 3000 < offset < 5000 else rng.choice([None, 0.0, 4000.0, 1e9])
        fitness += ((volume or 0) - fitness) / 42
        fatigue += ((volume or 0) - fatigue) / 7
        days.append({"person_id": 1, "date": day, "volume_kg": volume})
        expected.append((fitness, fatigue))
    actual = rows(
        load.fitness_fatigue(frame(spark, days, schemas.DAILY_FACTS)),
        "date",
        "fitness",
        "fatigue",
    )
    np.testing.assert_allclose([row[1:] for row in actual], expected, rtol=1e-9)


def test_meal_combinations_counts_basket_with_fifty_thousand_foods(spark):
    baskets = [
        ["egg", "oats", "tea"],
        ["egg", "oats", "tea", "tea"],
        ["egg", "tea"],
        ["tea"],
    ]
    baskets.append(["egg", "oats", "tea", *(f"rare {i}" for i in range(50_000))])
    entries = [
        (person_id, DAY, "lunch", food)
        for person_id, foods in enumerate(baskets)
        for food in foods
    ]
    schema = {"person_id": "bigint", "date": "date", "meal": "string", "food": "string"}
    assert_same_rows(
        rows(meals.meal_combinations(frame(spark, entries, schema))),
        [
            ("egg", "oats", "", 3, 0.6),
            ("egg", "tea", "", 4, 0.8),
            ("oats", "tea", "", 3, 0.6),
            ("egg", "oats", "tea", 3, 0.6),
        ],
    )


def test_percentiles_are_input_values_within_rank_tolerance(spark):
    rng = random.Random(1)
    days = [
        {
            "date": DAY - timedelta(days_ago),
            "kcal": rng.lognormvariate(7, 2),
            "steps": rng.choice([None, -1, 0, 9]),
        }
        for days_ago in rng.choices(range(9), k=60_000)
    ] + [{"date": DAY, "sleep_h": 99.0}]
    values_by_group = defaultdict(list)
    for day in days:
        for metric in population.NORM_METRICS:
            if day.get(metric) is not None:
                values_by_group[metric, day["date"].replace(day=1)].append(day[metric])

    actual = rows(
        population.population_percentiles(
            frame(spark, days, schemas.DAILY_FACTS).repartition(8)
        )
    )

    assert [row[:3] for row in actual] == sorted(
        (*group, len(values)) for group, values in values_by_group.items()
    )
    for metric, month, count, *quantiles in actual:
        sorted_values = np.sort(values_by_group[metric, month])
        for percentile, quantile in zip(population.PERCENTILES, quantiles, strict=True):
            ranks = np.flatnonzero(sorted_values == quantile) + 1
            assert np.abs(ranks - percentile / 100 * count).min() <= 0.005 * count + 1


def test_active_people_estimate_is_within_five_percent_of_exact_count(spark):
    rng = random.Random(1)
    offsets = [*range(10), 16, 17, 45]
    events = [
        ("steps", rng.choice(offsets), rng.choice([1, rng.getrandbits(17)]))
        for _ in range(150_000)
    ]
    events += [("Steps", 3, 1), ("Steps", 9, 2), ("Steps", 10, 2)]
    people_by_group = defaultdict(set)
    for sample_type, offset, person_id in events:
        people_by_group[sample_type, offset].add(person_id)
    samples = [
        (sample_type, datetime(2026, 3, 2) + timedelta(offset), person_id)
        for sample_type, offset, person_id in events
    ]

    schema = {"sample_type": "string", "end_ts": "timestamp_ntz", "person_id": "bigint"}
    actual = rows(population.active_people_estimate(frame(spark, samples, schema)))

    assert [
        (sample_type, (day - DAY).days) for sample_type, day, *_ in actual
    ] == sorted(people_by_group)
    for sample_type, day, *estimates in actual:
        for window_days, estimate in zip(
            population.ACTIVITY_WINDOW_DAYS, estimates, strict=True
        ):
            exact_count = len(
                set().union(
                    *(
                        people_by_group.get(
                            (sample_type, (day - DAY).days - days_ago), ()
                        )
                        for days_ago in range(window_days)
                    )
                )
            )
            assert estimate == pytest.approx(exact_count, rel=0.05)
