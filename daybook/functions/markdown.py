"""Parsers for flat front matter and ``- name:: value`` inline fields in Markdown notes.

All functions expect LF line endings. The patterns use possessive quantifiers to keep matching time
linear in the length of a note, regardless of padding.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    call_function,
    concat,
    instr,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    substr,
    substring_index,
    when,
)

from daybook.functions.text import blank_to_null, strip

_FRONT_MATTER_DELIMITER = "---"
_KEY = r"[A-Za-z0-9_-]++"
_INLINE_WHITESPACE = r"[^\S\n]*+"
_AT_COMMENT_OR_END = r"(?=(?<=[ \t])#|$)"
# Skip entries already in the form ``key: 7.5``: they are the common case, and replacement is the expensive step.
_ENTRY = (
    rf"(?mdU)^({_KEY}):(?![^ \t\n]| [0-9.,]++$){_INLINE_WHITESPACE}(?:"
    r'"([^"\n]*+)"'
    r"|'([^'\n]*+)'"
    rf"|(?:null|~){_INLINE_WHITESPACE}{_AT_COMMENT_OR_END}"
    rf"|(.*?){_AT_COMMENT_OR_END}"
    r").*"
)

# The field name may start on a later line than its bullet. It may be whitespace-only, but not absent.
_FIELD = rf"(?mdU)^{_INLINE_WHITESPACE}[-*](?!::)\s*+([^:\n]*+(?<!\n)::.*)"


def front_matter(text: Column) -> Column:
    """Extract a note's front matter, normalizing entries to ``key: value`` with an LF before each line.

    Quotes, comments and null literals are removed. Types are not inferred, so ``off`` and ``7:30``
    stay as written. Returns null unless the note starts with a closed front matter block.
    """
    closing_delimiter = f"\n{_FRONT_MATTER_DELIMITER}"
    # Indent the opening line so that it is never parsed as an entry.
    block = concat(lit("\n "), substring_index(text, closing_delimiter, 1))
    return when(
        text.startswith(_FRONT_MATTER_DELIMITER) & text.contains(closing_delimiter),
        regexp_replace(block, _ENTRY, "$1: $2$3$4"),
    )


def front_matter_value(block: Column | str, key: Column | str) -> Column:
    """Return the last value of a key in a :func:`front_matter` block, or null if it is missing or blank."""
    key_prefix = (
        lit(f"\n{key}: ") if isinstance(key, str) else concat(lit("\n"), key, lit(": "))
    )
    # If the key is missing, this returns the whole block, whose first line is empty.
    after_key = call_function("substring_index", block, key_prefix, lit(-1))
    return blank_to_null(substring_index(after_key, "\n", 1))


def front_matter_entries(block: Column | str) -> Column:
    """Return a block's entries as an array of ``(key, position, value)``, sorted by key and position."""
    keys, values = (
        regexp_extract_all(block, lit(rf"(?d)\n({_KEY}): (.*)"), group)
        for group in (1, 2)
    )
    positions = sequence(lit(1), array_size(keys))
    return sort_array(
        arrays_zip(
            keys.alias("key"), positions.alias("position"), values.alias("value")
        )
    )


def inline_fields(text: Column | str) -> Column:
    """Extract the ``name:: value`` text of each field bullet into an array, in document order."""
    return regexp_extract_all(text, lit(_FIELD))


def field_name(field: Column | str) -> Column:
    """Return the trimmed name of an :func:`inline_fields` element."""
    return strip(substring_index(field, ":", 1))


def field_value(field: Column | str) -> Column:
    """Return the trimmed, possibly empty value of an :func:`inline_fields` element."""
    return strip(untrimmed_field_value(field))


def untrimmed_field_value(field: Column | str) -> Column:
    """Return everything after the ``::`` separator, for parsers that already ignore whitespace."""
    return substr(field, instr(field, "::") + 2)
