"""Helpers for building small test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
LABELS_SCHEMA = {"doc_id": "bigint", "quality": "int", "toxic": "int"}
BENCHMARK_SCHEMA = {"item_id": "bigint", "text": "string"}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    score lang_pred verdict piece start length ids sequence_id offset rank lane place row key kept class_id root label
    tokens template words width text_hash spans rule host path n_words variant news cost pivot share mined count
""".split()


def documents(spark: SparkSession, texts: Iterable[str | None | tuple]) -> DataFrame:
    """Build a documents DataFrame from texts, numbered from 0, or from ``(doc_id, text[, lang])`` tuples."""
    records = (
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    )
    return frame(
        spark,
        [dict(zip(DOCUMENTS_SCHEMA, row, strict=False)) for row in records],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns to check that operators tolerate column name collisions."""
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def words(
    count: int, seed: int, syllables: str = "ba ko mi tu re sa lo ne di pu"
) -> list[str]:
    """Generate synthetic words from random syllables."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def generate_text(count: int, seed: int) -> str:
    """Generate a text of ``count`` synthetic words."""
    return " ".join(words(count, seed))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is final if the DataFrame has been executed."""
    return df._jdf.queryExecution().executedPlan().toString()
