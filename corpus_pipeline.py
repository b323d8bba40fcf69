"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last return ``documents`` rows and pass extra columns
through unchanged. Null and empty texts have no language, so the first stage drops them; the second drops duplicates.
Empty input passes through all stages and produces no chunks.

Stages are evaluated lazily, so calling one directly leaves its batch size config set on the session.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from daybook.llm import (
    decontamination,
    language,
    near_duplicates,
    packing,
    personal_data,
)
from daybook.llm.corpus import SMALL_BATCH_CONFIG, read_table, use_small_batches
from daybook.llm.personal_data_examples import generate_seed_examples
from daybook.llm.queries import SEQUENCE_TOKENS, packing_vocabulary
from daybook.session import session_defaults
from daybook.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that have no letters or match no corpus language. A null ``lang`` alone does not drop a row."""
    use_small_batches(spark)
    return language.keep_known_languages(docs, language.learn_languages(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id per cluster. All empty texts form one cluster."""
    use_small_batches(spark)
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an item from ``benchmark`` in ``sf_dir``. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data with placeholders and recompute ``n_chars``. All rows are kept; null text stays null."""
    use_small_batches(spark)
    model = personal_data.learn_personal_data(generate_seed_examples(spark))
    return personal_data.redact_personal_data(docs, model).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every chunk with its token ids and sequence position. Null or empty text yields only the end token."""
    use_small_batches(spark)
    packed = packing.pack_chunks(
        packing.chunk_documents(docs, packing_vocabulary(), SEQUENCE_TOKENS),
        SEQUENCE_TOKENS,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with session_defaults(spark, SMALL_BATCH_CONFIG):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
