"""Detect benchmark contamination in documents, including items whose numbers, names or units were changed.

Documents and items are normalized to templates: lowercase tokens with a typed placeholder (a slot) for every number,
name and unit. Sliding windows over the templates are joined on their hash. Matches within one document-item alignment
must then bind the item's slots consistently, which distinguishes a reparameterised question from a text that merely
has the same structure.

Only built-in Spark expressions are used. A size-bounded Bloom filter drops nearly all non-matching windows before the
join, so the corpus is not shuffled even when the benchmark is too large to broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    least,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from daybook.llm.corpus import broadcast_if_small, document_id, sanitized_text
from daybook.llm.expressions import evaluate_once
from daybook.llm.sieve import approximate_semi_join
from daybook.skew import skew_join
from daybook.sources.scratch import materialize

# Units of length, mass, volume, time, money and ratio. A word is a unit only if it follows a number.
UNITS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch inches ft foot feet yard yards
    mile miles mph mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds ml l liter liters
    litre litres cup cups gallon gallons second seconds minute minutes hour hours day days week weeks month months year
    years cent cents dollar dollars euro euros yen percent degree degrees
""".split()
# Numbers commonly spelled out in questions. "One" is excluded because it is usually a pronoun.
NUMBER_WORDS = """
    two three four five six seven eight nine ten eleven twelve fifteen twenty thirty forty fifty hundred thousand
""".split()
# Common sentence-initial words, which are capitalised but are not names.
COMMON_OPENERS = """
    a an the this that if how what which when where who why each every in on at for after before then there he she it
    they his her their i we you and but of is are find
""".split()

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Matches a word in a cased script, a number, a single Chinese or Japanese character, or a word in any other script.
_TOKEN = r"[\p{LC}\p{M}]++|[0-9]++(?:[.,][0-9]++)*+|[ぁ-鿿]|[\p{Lo}\p{Lm}\p{M}]++"
_ROW_KEY = ["doc_id", "text_hash"]


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 8,
    min_tokens: int = 13,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Return one row per document and matching benchmark item (``item_id``, ``text``).

    A document matches an item if consistent windows cover at least ``min_tokens`` of the item's tokens or a
    ``min_coverage`` fraction of them. Case, punctuation and whitespace are ignored. The output columns are ``doc_id``,
    ``text_hash`` (which distinguishes rows with duplicate or null ids), ``item_id``, ``share`` (the covered fraction)
    and ``reparameterised`` (whether any slot value changed). Items shorter than the window must match in full. Null
    items and items with fewer than five tokens are ignored, as they are too short to identify.
    """
    index = materialize(_build_benchmark_windows(benchmark, window_size), "benchmark")
    widths = sorted(width for (width,) in index.select("width").distinct().collect())
    tokenized = docs.select(*_row_key(), _tokenize(sanitized_text()).alias("tokens"))
    templates = tokenized.withColumn("template", evaluate_once(col("tokens"), template))
    windows = _explode_windows(
        templates, lit(widths or [window_size]), window_size, _ROW_KEY
    )
    index = index.selectExpr(
        "key",
        "item_id",
        "item_tokens",
        "place AS item_place",
        "words AS item_words",
        "slots",
    )
    window_matches = skew_join(
        approximate_semi_join(windows, index, ["key"]), index, ["key"]
    )

    covered_count = size(array_distinct(flatten(collect_set("covered")))).alias(
        "covered"
    )
    coverage = _compute_alignments(window_matches).groupBy(
        *_ROW_KEY, "item_id", "item_tokens"
    )
    coverage = coverage.agg(
        covered_count, bool_or("reparameterised").alias("reparameterised")
    )
    coverage = coverage.withColumn("share", col("covered") / col("item_tokens"))
    matches = coverage.filter(
        (col("covered") >= min_tokens) | (col("share") >= min_coverage)
    )
    return matches.select(*_ROW_KEY, "item_id", "share", "reparameterised")


def flag_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the matched ``item_ids``, their maximum coverage (``largest_share``) and
    whether any match was ``reparameterised``, for every input row.

    The full text is searched without truncation. Null and empty texts are never flagged, and an empty benchmark flags
    nothing. Duplicate rows and rows with a null id are each evaluated on their own text.
    """
    matches = find_benchmark_matches(docs, benchmark).groupBy(*_ROW_KEY)
    matches = matches.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("share").alias("share"),
        bool_or("reparameterised").alias("reparameterised"),
    )
    return skew_join(docs.select(*_row_key()), matches, _ROW_KEY, "left").selectExpr(
        "doc_id",
        "share IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(share, 0) AS largest_share",
        "coalesce(reparameterised, false) AS reparameterised",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows that :func:`flag_contamination` would flag, and return the rest unchanged."""
    contaminated_keys = materialize(
        find_benchmark_matches(docs, benchmark).select(*_ROW_KEY), "leaks"
    )
    keyed_docs = docs.select(struct("*").alias("row"), *_row_key())
    return skew_join(
        keyed_docs, broadcast_if_small(contaminated_keys), _ROW_KEY, "left_anti"
    ).select("row.*")


def template(tokens: Column, with_names: bool = True) -> Column:
    """Lowercase the tokens and replace numbers, units and optionally names with placeholders.

    Any capitalised word outside ``COMMON_OPENERS`` counts as a name regardless of position, so an item has the same
    template in any context. A word with no lowercase neighbour is treated as part of a heading instead.
    """

    def is_number(word: Column) -> Column:
        return word.between("0", ":") | word.isin(NUMBER_WORDS)

    def normalize_token(word: Column, position: Column) -> Column:
        token = tokens[position]
        prev_token = get(tokens, position - 1)
        next_token = get(tokens, position + 1)
        placeholder = when(is_number(word), NUMBER).when(
            word.isin(UNITS) & is_number(lower(prev_token)), UNIT
        )
        if with_names:
            is_capitalised = (word != token) & token.rlike(r"^\p{Lu}\p{Ll}")
            in_sentence = prev_token.rlike(r"^\p{Ll}") | next_token.rlike(r"^\p{Ll}")
            placeholder = placeholder.when(
                is_capitalised & ~word.isin(COMMON_OPENERS) & in_sentence, NAME
            )
        return placeholder.otherwise(word)

    return transform(transform(tokens, lambda token: lower(token)), normalize_token)


def _tokenize(text: Column) -> Column:
    # Uppercasing expands a sharp s to "SS", so normalize both spellings to the same token.
    return regexp_extract_all(replace(text, lit("ß"), lit("ss")), lit(_TOKEN), 0)


def _row_key() -> list[Column]:
    return [document_id(), xxhash64(sanitized_text()).alias("text_hash")]


def _build_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Build each item's windows with and without name slots, since names can't be detected in a single-case copy."""
    items = benchmark.select(
        "item_id", _tokenize(sanitized_text()).alias("tokens")
    ).distinct()
    items = items.withColumn("item_tokens", size("tokens")).filter(
        col("item_tokens") >= min(5, window_size)
    )
    variants = array(template(col("tokens")), template(col("tokens"), with_names=False))
    items = items.withColumn("template", explode(variants))
    widths = array(least("item_tokens", lit(window_size)))
    slots = F.slice("template", col("place") + 1, col("width")).alias("slots")
    return _explode_windows(
        items, widths, window_size, ["item_id", "item_tokens", "width", slots]
    ).distinct()


def _explode_windows(
    df: DataFrame, widths: Column, window_size: int, keep_cols: list[str | Column]
) -> DataFrame:
    """Return one row per start position (``place``) and valid ``width``, with its join ``key`` and original ``words``.

    A window that is mostly slots would match any table of numbers, so its key hashes the actual words instead.
    """
    # Encode each token as its hash, using the lowest bit to flag slots.
    codes = expr(
        "transform(template, token -> xxhash64(token) & ~1 | int(startswith(token, '<')))"
    )
    # posexplode_outer stops Spark from inferring a filter that would compute every template twice.
    windows = df.withColumn("codes", codes).select(
        "*", posexplode_outer("codes").alias("place", "code")
    )
    windows = windows.withColumn("width", explode(widths)).filter(
        "place + width <= size(tokens)"
    )
    words, hashes = (
        F.slice(column, col("place") + 1, col("width"))
        for column in ("tokens", "codes")
    )
    n_slots = expr(
        " + ".join(
            f"if({i} < width, codes[place + {i}] & 1, 0)" for i in range(window_size)
        )
    )
    key = when(
        2 * n_slots > col("width"), xxhash64(lower(concat_ws(" ", words)))
    ).otherwise(xxhash64(hashes))
    return windows.select(*keep_cols, "place", key.alias("key"), words.alias("words"))


def _compute_alignments(window_matches: DataFrame) -> DataFrame:
    """Compute the ``covered`` item positions for each document, item and alignment offset (``shift``).

    Slot bindings are consistent if each item value always maps to the same document value, and distinct names stay
    distinct. If they are inconsistent, only verbatim windows count towards coverage.
    """
    bindings = expr("""filter(
            transform(slots, (slot, i) -> struct(slot, lower(item_words[i]) AS was, lower(words[i]) AS now)),
            binding -> startswith(binding.slot, '<'))""")
    windows = window_matches.withColumn("bindings", bindings).selectExpr(
        *_ROW_KEY,
        "item_id",
        "item_tokens",
        "place - item_place AS shift",
        "sequence(item_place, item_place + size(slots) - 1) AS places",
        "bindings",
        "forall(bindings, binding -> binding.was = binding.now) AS is_verbatim",
    )
    alignments = windows.groupBy(*_ROW_KEY, "item_id", "item_tokens", "shift").agg(
        expr("array_distinct(flatten(collect_set(bindings))) AS bindings"),
        expr("array_distinct(flatten(collect_set(places))) AS matched"),
        expr(
            "array_distinct(flatten(collect_set(places) FILTER (WHERE is_verbatim))) AS verbatim"
        ),
        expr("NOT bool_and(is_verbatim) AS changed"),
    )
    is_consistent = expr(
        f"""size(bindings) = size(array_distinct(transform(bindings, b -> concat(b.slot, b.was))))
        AND size(bindings) = size(array_distinct(
            transform(bindings, b -> concat(b.slot, if(b.slot = '{NAME}', b.now, b.was)))))"""
    )
    covered = when(is_consistent, col("matched")).otherwise(col("verbatim"))
    return alignments.withColumns(
        {"covered": covered, "reparameterised": is_consistent & col("changed")}
    )
