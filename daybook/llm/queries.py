"""Predefined corpus queries. Each runs one operator with production settings on the tables in a data directory."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    crc32,
    expr,
    greatest,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    when,
)

from daybook.llm import (
    decontamination,
    language,
    near_duplicates,
    packing,
    personal_data,
    quality,
    repeats,
    token_files,
    toxicity,
    urls,
)
from daybook.llm.corpus import is_held_out, read_table
from daybook.llm.personal_data_examples import generate_seed_examples
from daybook.llm.tokens import Vocabulary
from daybook.skew import skew_join
from daybook.sources.scratch import create_scratch_folder

REPEATED_PASSAGES_SQL = (
    Path(__file__).with_name("repeated_passages.sql").read_text(encoding="utf-8")
)

SEQUENCE_TOKENS = 2048
TOXICITY_THRESHOLD = 0.3
BLOCKED_KEYWORDS = [
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
]
SITE_RULES = (
    urls.SiteRule(urls.ALLOW, "com", "/"),
    urls.SiteRule(urls.BLOCK, "example.com", "/en/"),
    urls.SiteRule(urls.ALLOW, "www.example.com", "/en/"),
    urls.SiteRule(urls.BLOCK, "net", "/es/"),
    urls.SiteRule(urls.BLOCK, "net", "/fr/"),
)


def packing_vocabulary() -> Vocabulary:
    """Load the tokenizer and end-of-document token id used for sequence packing."""
    return Vocabulary.load("word_bpe_49k.json", end_id=0)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using prototypes learned from the training split."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language.identify_languages(
        docs, language.learn_languages(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum in place of its token ids."""
    chunks = packing.chunk_documents(
        read_table(spark, data_dir, "documents"), packing_vocabulary(), SEQUENCE_TOKENS
    )
    return packing.pack_chunks(_with_checksum(chunks), SEQUENCE_TOKENS)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to rules mined from labelled pages.

    A page is a blocked training example if a site rule blocks it, its host contains a blocked keyword, or the document
    whose id ends its path is labelled toxic or low quality. Any other page with a matching rule or a label is an
    allowed example.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = (
        read_table(spark, data_dir, "labels")
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
    )
    path_doc_id = regexp_extract("path", r"/([0-9]+)[^/0-9]*/?$", 1).try_cast("bigint")
    pages_with_rules = urls.with_site_rule(pages, SITE_RULES).withColumn(
        "doc_id", path_doc_id
    )
    examples = skew_join(
        pages_with_rules,
        labels.agg(expr("bool_or(toxic = 1 OR quality = 0) AS bad")),
        ["doc_id"],
        "left",
    )
    has_blocked_keyword = when(
        arrays_overlap(split("host", "[.-]"), lit(BLOCKED_KEYWORDS)), True
    )
    blocked = greatest(col("verdict") == urls.BLOCK, has_blocked_keyword, "bad").alias(
        "blocked"
    )
    return urls.classify_urls(
        pages, SITE_RULES, urls.mine_block_rules(examples.select("url", blocked))
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return near_duplicates.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using insults learned from labelled documents in the training split."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = toxicity.score_toxicity(
        docs, toxicity.learn_insults(docs, labels.filter(~is_held_out()))
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "matched_clauses"
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents' token ids to seekable files, then read them back with a checksum in place of the ids."""
    path = output or create_scratch_folder(spark, "tokens").path
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=2)
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), vocabulary, path
    )
    return _with_checksum(token_files.read_token_files(spark, path))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the fixed thresholds and learned rules."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    evaluated = quality.evaluate_quality(
        docs, quality.learn_quality_rules(docs, labels.filter(~is_held_out()))
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", "rule")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, with counts and a digest of the pattern-matched spans."""
    model = personal_data.learn_personal_data(generate_seed_examples(spark))
    detections = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents"), model
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return detections.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in personal_data.PATTERNS
        ),
        sha2(
            personal_data.format_spans(filter_spans(*personal_data.PATTERNS)), 256
        ).alias("base_sha256"),
        personal_data.format_spans(col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier documents, with a digest of the deduplicated text."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, either verbatim or with different numbers, names or units."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contamination(docs, benchmark)


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")
