"""URL filtering with explicit site rules, falling back to association rules mined from labelled URLs.

Uses only built-in Spark expressions and Spark's FP-growth.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_intersect,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from daybook.skew import skew_join
from daybook.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Limits that keep the model small enough to broadcast.
MAX_RULES = 10_000
MAX_VOCABULARY = 2_000


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


def with_site_rule(urls: DataFrame, site_rules: Sequence[SiteRule]) -> DataFrame:
    """Add the ``url``'s ``host`` and ``path``, and the longest matching ``rule`` and its ``verdict`` (null if none).

    Block rules win ties on length. A null URL, or one without ``://``, has an empty host and path.
    """
    host, path = col("host"), col("path")
    matched_rule = when(lit(False), lit(None).cast("array<string>"))
    for rule in sorted(
        site_rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK, str(rule))
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        matched_rule = matched_rule.when(is_match, lit([str(rule), rule.verdict]))
    parts = {
        "host": translate(_extract_url_part("host"), ascii_uppercase, ascii_lowercase),
        "path": _extract_url_part("path"),
    }
    return urls.withColumns(parts).withColumns(
        {"rule": matched_rule[0], "verdict": matched_rule[1]}
    )


def mine_block_rules(
    examples: DataFrame,
    min_support: float = 0.001,
    min_confidence: float = 0.9,
    min_count: int = 10,
    max_examples: int = 200_000,
    tokens_per_example: int = 8,
) -> DataFrame:
    """Mine sets of ``tokens`` that predict a blocked URL, with their ``confidence`` and ``support``.

    Uses a hash-based sample of at most ``max_examples`` distinct rows of ``url`` and boolean ``blocked``. Rows with a
    null are ignored, and empty input gives no rules. A rule must meet both ``min_support`` and ``min_count``. It must
    also reach ``min_confidence`` on the examples that no higher-ranked rule matches, which drops rules that merely
    co-occur with the real cause. FP-growth enumerates every subset of a frequent URL's tokens, so each example is
    limited to its ``tokens_per_example`` tokens with the highest block rate.
    """
    deduplicated = examples.select("url", "blocked").dropna().distinct()
    sampled_urls = (
        deduplicated.orderBy(xxhash64("url"), "url", "blocked")
        .limit(max_examples)
        .repartition("url")
    )
    sample = materialize(
        sampled_urls.select(_url_tokens().alias("tokens"), "blocked"), "urls"
    )
    sample_size = sample.count()
    count_threshold = max(min_count, min_support * sample_size)

    by_token = sample.select(explode("tokens").alias("token"), "blocked").groupBy(
        "token"
    )
    count_aggs = count_if("blocked").alias("blocked"), count("*").alias("all")
    frequent_tokens = by_token.agg(*count_aggs).filter(
        col("blocked") >= count_threshold
    )
    top_tokens = frequent_tokens.orderBy(
        desc(col("blocked") / col("all")), "token"
    ).take(MAX_VOCABULARY)
    if not top_tokens:
        return sample.selectExpr("tokens", "0D AS confidence", "0D AS support").limit(0)

    items = F.slice(
        array_intersect(lit([row.token for row in top_tokens]), "tokens"),
        1,
        tokens_per_example,
    )
    baskets = sample.select(
        when(col("blocked"), array_append(items, BLOCK)).otherwise(items).alias("items")
    )
    model = FPGrowth(
        minSupport=(count_threshold - 1e-6) / sample_size, minConfidence=min_confidence
    ).fit(baskets)
    candidates = model.associationRules.filter(col("consequent")[0] == BLOCK)
    rules = _drop_redundant_rules(
        candidates.select(
            sort_array("antecedent").alias("tokens"), "confidence", "support"
        )
    )
    rules = materialize(
        rules.orderBy(size("tokens"), desc("support"), "tokens").limit(MAX_RULES),
        "rules",
    )
    by_rule = (
        _with_best_rule(sample.groupBy("tokens").agg(*count_aggs), rules)
        .filter("mined IS NOT NULL")
        .groupBy("mined")
    )
    residual_confidence = (F.sum("blocked") / F.sum("all")).alias("own")
    return materialize(
        by_rule.agg(residual_confidence)
        .filter(col("own") >= min_confidence)
        .select("mined.*"),
        "rules",
    )


def classify_urls(
    pages: DataFrame, site_rules: Sequence[SiteRule], block_rules: DataFrame
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, site ``rule`` and ``verdict``, plus the highest-confidence
    ``mined_rule`` whose tokens all appear in the URL, with its ``confidence``.

    A matching site rule takes precedence. Otherwise a URL is blocked if a mined rule matches, and all others, including
    null URLs, are allowed. Ties between mined rules are broken by higher support, then fewer tokens, then alphabetical
    order. Duplicate rows are preserved.
    """
    annotated_pages = with_site_rule(
        pages.select("page_id", "url"), site_rules
    ).withColumn("tokens", _url_tokens())
    return _with_best_rule(annotated_pages, block_rules).selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        f"coalesce(verdict, if(mined IS NULL, '{ALLOW}', '{BLOCK}')) AS verdict",
        "array_join(mined.tokens, ' & ') AS mined_rule",
        "mined.confidence",
    )


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop rules for which removing one token gives a rule of equal or higher confidence."""
    rules = materialize(rules, "rules")
    token_subsets = explode(
        transform("tokens", lambda token: array_remove("tokens", token))
    ).alias("shorter")
    shorter_rules = rules.selectExpr(
        "tokens AS shorter", "confidence AS shorter_confidence"
    )
    redundant = (
        rules.select("*", token_subsets)
        .join(shorter_rules, "shorter")
        .filter("confidence <= shorter_confidence")
    )
    return rules.join(redundant.select("tokens"), "tokens", "left_anti")


def _with_best_rule(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the highest-ranked rule matching each row's ``tokens`` as the struct column ``mined``.

    Joins against an inverted index from token to rule. A rule matches if the row contains all of its tokens.
    """
    index = rules.select(
        explode("tokens").alias("token"),
        struct("tokens", "confidence", "support").alias("rule"),
    )
    index = broadcast(index) if rules.count() <= MAX_RULES else index
    postings = (
        df.select("tokens")
        .distinct()
        .withColumn("token", explode("tokens"))
        .join(index, "token")
    )
    matches = (
        postings.groupBy("tokens", "rule").count().filter("count = size(rule.tokens)")
    )
    best_rule = expr(
        "min_by(rule, struct(-rule.confidence, -rule.support, size(rule.tokens), rule.tokens)) AS mined"
    )
    return skew_join(df, matches.groupBy("tokens").agg(best_rule), ["tokens"], "left")


def _extract_url_part(part: str) -> Column:
    group = ("host", "path", "query").index(part) + 1
    return regexp_extract(
        coalesce(col("url").cast("string"), lit("")),
        r"://([^/?#]*)([^?#]*)([^#]*)",
        group,
    )


def _url_tokens() -> Column:
    """Return a URL's sorted distinct tokens, prefixed by URL part as in ``host:casino``. Numbers normalise to ``0``."""

    def tokenize_part(part: str) -> Column:
        words = regexp_extract_all(
            regexp_replace(lower(_extract_url_part(part)), "[0-9]+", "0"),
            lit(r"\p{L}+|0"),
            0,
        )
        return transform(words, lambda word: concat(lit(f"{part}:"), word))

    return sort_array(
        array_distinct(
            concat(tokenize_part("host"), tokenize_part("path"), tokenize_part("query"))
        )
    )
