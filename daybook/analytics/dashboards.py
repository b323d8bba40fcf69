"""Render dashboards as Markdown notes from the three fact tables.

Each note covers a month of daily rows, a year of weekly rows or a year of one lift, so every note, and every
group collected to build one, has at most 366 rows.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    date_format,
    expr,
    left,
    lit,
    lower,
    regexp_replace,
    sort_array,
    struct,
    translate,
    xxhash64,
)

from daybook.journal import DASHBOARDS

_NULL_PLACEHOLDER = "–"
_BAR_WIDTH = 10
_MAX_FILE_NAME_LENGTH = 40


def render_dashboard_notes(
    daily: DataFrame, sessions: DataFrame, weekly: DataFrame
) -> DataFrame:
    """Render all dashboards as rows of ``person_id``, ``note_path`` and ``note_text``."""
    return reduce(
        DataFrame.unionByName,
        [
            render_monthly_pages(daily),
            render_training_pages(weekly),
            render_lift_pages(sessions),
        ],
    )


def render_monthly_pages(daily: DataFrame) -> DataFrame:
    """Render one page per person and month with daily training, food, sleep and ratings."""
    month = date_format("date", "yyyy-MM")
    return _render_pages(
        daily,
        section="Days",
        name=month,
        title=concat(lit("Days of "), month),
        order="date",
        summary={
            "Sessions done": expr("count_if(plan_status IN ('done', 'extra'))"),
            "Sessions skipped": expr("count_if(plan_status = 'skipped')"),
            "Days on calorie target": expr("count_if(food_status = 'on_target')"),
            "Days with enough protein": count_if("hit_protein"),
            "Mean sleep (h)": _format_decimal(avg("sleep_h"), 1),
            "Mean energy": _format_decimal(avg("energy"), 1),
        },
        table={
            "Day": col("date"),
            "Plan": _sanitize_table_cell("planned_session"),
            "Training": col("plan_status"),
            "Volume (kg)": _format_decimal("volume_kg"),
            "Cardio (min)": _format_decimal("cardio_min"),
            "Eaten (kcal)": _format_decimal("kcal"),
            "Target (kcal)": col("kcal_target"),
            "Food": translate("food_status", "_", " "),
            "Sleep (h)": _format_decimal("sleep_h", 1),
            "Steps": col("steps"),
            "Energy": _format_decimal("energy", 1),
            "Mood": _format_decimal("mood", 1),
            "Gut": _format_decimal("gut", 1),
        },
    )


def render_training_pages(weekly: DataFrame) -> DataFrame:
    """Render one page per person and year comparing planned and completed sessions by week."""
    year = date_format("week_start", "yyyy")
    return _render_pages(
        weekly,
        section="Training",
        name=year,
        title=concat(lit("Training in "), year),
        order="week_start",
        summary={
            "Sessions planned": F.sum("planned_sessions"),
            "Adherence (%)": _format_decimal(
                expr("try_divide(100 * sum(done_sessions), sum(planned_sessions))")
            ),
            "Volume (kg)": _format_decimal(F.sum("volume_kg")),
        },
        table={
            "Week of": col("week_start"),
            "Planned": col("planned_sessions"),
            "Done": col("done_sessions"),
            "Extra": col("extra_sessions"),
            "Adherence": expr(
                f"rpad(repeat('█', int(round(adherence * {_BAR_WIDTH}))), {_BAR_WIDTH}, '░')"
            ),
            "Volume (kg)": _format_decimal("volume_kg"),
        },
    )


def render_lift_pages(sessions: DataFrame) -> DataFrame:
    """Render one page per person, exercise and year showing progression by session."""
    year = date_format("date", "yyyy")
    # Exercise names are free text; the hash suffix distinguishes names that sanitize to the same slug.
    slug = left(
        regexp_replace("exercise", r"[^\p{L}\p{N}]+", "-"), lit(_MAX_FILE_NAME_LENGTH)
    )
    file_name = concat_ws("-", slug, lower(F.hex(xxhash64("exercise"))))
    return _render_pages(
        sessions,
        section="Lifts",
        name=concat_ws("/", year, file_name),
        title=concat(_sanitize_table_cell("exercise"), lit(" in "), year),
        order="date",
        summary={
            "Sessions": count("*"),
            "Best estimated one-rep max (kg)": _format_decimal(F.max("est_1rm_kg"), 1),
        },
        table={
            "Day": col("date"),
            "Sets": col("sets"),
            "Reps": col("total_reps"),
            "Top weight (kg)": _format_decimal("top_weight_kg", 1),
            "One-rep max (kg)": _format_decimal("est_1rm_kg", 1),
            "Change (kg)": _format_decimal("est_1rm_change_kg", 1),
        },
    )


def _render_pages(
    df: DataFrame,
    *,
    section: str,
    name: Column,
    title: Column,
    order: str,
    summary: Mapping[str, Column],
    table: Mapping[str, Column],
) -> DataFrame:
    """Render one note per person and ``name`` with a title, a list of aggregates and a table of the input rows."""
    line = concat(
        lit("| "), concat_ws(" | ", *map(_format_value, table.values())), lit(" |")
    )
    lines = df.select(
        "*",
        concat(lit(f"{DASHBOARDS}/{section}/"), name, lit(".md")).alias("note_path"),
        concat(lit("# "), title, lit("\n")).alias("heading"),
        struct(order, line.alias("text")).alias("line"),
    )
    text = concat_ws(
        "\n",
        "heading",
        *(
            concat(lit(f"- {label}: "), _format_value(value))
            for label, value in summary.items()
        ),
        lit(f"\n| {' | '.join(table)} |\n|{'---|' * len(table)}"),
        sort_array(collect_list("line"))["text"],
        lit(""),
    )
    return (
        lines.groupBy("person_id", "note_path", "heading")
        .agg(text.alias("note_text"))
        .drop("heading")
    )


def _format_value(value: Column) -> Column:
    return coalesce(value.cast("string"), lit(_NULL_PLACEHOLDER))


def _format_decimal(value: Column | str, decimals: int = 0) -> Column:
    number = col(value) if isinstance(value, str) else value
    return coalesce(
        number.try_cast(f"decimal(18, {decimals})").cast("string"),
        number.cast("string"),
    )


def _sanitize_table_cell(column: str) -> Column:
    """Replace pipes and line breaks in user-entered text so it is safe in a Markdown table cell."""
    return translate(column, "|\r\n", "/  ")
