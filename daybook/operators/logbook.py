"""The logbook: the union of the four staged note tables as a single long table.

``table_name`` identifies each row's staged table; columns specific to the other three are null.
Daily rollups and checks read the logbook so that they need one aggregation rather than one per table.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, expr, lit, posexplode, when

from daybook import journal
from daybook.functions import markdown, training
from daybook.functions.text import first_matching_label, name_key
from daybook.operators import extract, staging

# Predicates that route each note part to a staged table. Part 0 is the front matter; the rest are inline fields.
_TABLE_PREDICATES = {
    staging.SETS: f"part > 0 AND folder = '{journal.WORKOUTS}'",
    staging.WORKOUTS: f"part > 0 AND folder = '{journal.HEALTH}'",
    staging.CHECKINS: f"part = 0 AND folder = '{journal.DAYS}'",
    staging.HEALTH: f"part = 0 AND folder = '{journal.HEALTH}'",
}


def union_tables(
    tables: Mapping[str, DataFrame], label_column: str = "table_name"
) -> DataFrame:
    """Union tables by column name, labelling each row with its source. The four staged tables yield the logbook."""
    labelled_dfs = (
        df.withColumn(label_column, lit(name)) for name, df in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def from_notes(
    notes: DataFrame, folders: Sequence[str] = journal.DATED_FOLDERS
) -> DataFrame:
    """Build the logbook directly from ``notes`` in a single pass, preserving any extra input columns."""
    return (
        extract.dated_notes(notes, folders)
        .transform(_explode_parts)
        .transform(_with_front_matter_numbers)
        .transform(extract.with_workout_numbers)
        .transform(_explode_sets)
        .transform(extract.with_set_numbers)
        .drop("note_text", "folder", "block", "part", "field")
    )


def _when_table(table: str, value: Column) -> Column:
    return when(expr(_TABLE_PREDICATES[table]), value)


def _explode_parts(dated: DataFrame) -> DataFrame:
    folder, part = col("folder"), col("part")
    block = when(folder != journal.WORKOUTS, markdown.front_matter(col("note_text")))
    fields = when(
        folder != journal.DAYS, markdown.inline_fields("note_text")
    ).otherwise(array())
    parts = dated.withColumn("block", block).select(
        "*", posexplode(concat(array(lit(None)), fields)).alias("part", "field")
    )
    field_key = name_key(markdown.field_name("field"))
    return parts.withColumns(
        {
            "table_name": first_matching_label(_TABLE_PREDICATES),
            "field_number": _when_table(staging.SETS, part),
            "exercise": _when_table(staging.SETS, field_key),
            "workout_number": _when_table(staging.WORKOUTS, part),
            "workout": _when_table(staging.WORKOUTS, field_key),
            "workout_text": _when_table(
                staging.WORKOUTS, markdown.field_value("field")
            ),
        }
    )


def _with_front_matter_numbers(parts: DataFrame) -> DataFrame:
    day_block = _when_table(staging.CHECKINS, col("block"))
    health_block = _when_table(staging.HEALTH, col("block"))
    sources = {
        **{
            staging.CHECKIN_COLUMNS[key]: (day_block, key, parse)
            for key, parse in staging.CHECKIN_PARSERS.items()
        },
        **{
            key: (health_block, key, parse)
            for key, parse in staging.HEALTH_PARSERS.items()
        },
    }
    raw_cols = {
        name: markdown.front_matter_value(block, key)
        for name, (block, key, _) in sources.items()
    }
    return parts.withColumns(raw_cols).withColumns(
        {name: parse(col(name)) for name, (*_, parse) in sources.items()}
    )


def _explode_sets(parts: DataFrame) -> DataFrame:
    """Explode gym log fields into one row per set.

    Gym log front matter has no sets and is dropped; parts from other folders keep one row each.
    """
    tokens = training.extract_set_tokens(markdown.untrimmed_field_value("field"))
    set_texts = when(col("folder") == journal.WORKOUTS, tokens).otherwise(
        array(lit(None))
    )
    sets = parts.select("*", posexplode(set_texts).alias("set_number", "set_text"))
    return sets.withColumn("set_number", expr("nvl2(set_text, set_number + 1, NULL)"))
