"""String expressions. Stored strings use binary comparison; use ``collate_ci_ai`` where case or accents vary."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    collate,
    concat,
    concat_ws,
    decode,
    lit,
    lower,
    regexp_extract_all,
    split,
    substr,
    substring,
    upper,
)

from rentframe.functions import ColumnOrName, as_column

CI_AI_COLLATION = "UNICODE_CI_AI"

# A word is a maximal sequence of Unicode letters and numbers.
WORD_PATTERN = r"[\p{L}\p{N}]+"


def collate_ci_ai(text: ColumnOrName) -> Column:
    """Make comparison, grouping and sorting case- and accent-insensitive. Whitespace remains significant."""
    return collate(text, CI_AI_COLLATION)


def full_name(
    first_name: ColumnOrName = "first_name", last_name: ColumnOrName = "last_name"
) -> Column:
    """Concatenate the first and last name with a space, returning null if either is null."""
    return concat(first_name, lit(" "), last_name)


def capitalize(text: ColumnOrName) -> Column:
    """Uppercase the first character and lowercase the rest. Unlike ``initcap``, later words are not capitalized."""
    return concat(upper(substring(text, 1, 1)), lower(substr(text, lit(2))))


def lower_bytes(binary: ColumnOrName, charset: str | None = None) -> Column:
    """Decode and lowercase a binary column. Without a charset it is returned unchanged, since bytes have no case."""
    return lower(decode(binary, charset)) if charset else as_column(binary)


def words(*text_cols: ColumnOrName) -> Column:
    """Tokenize the columns into lowercase words, preserving order and duplicates. Nulls yield no tokens."""
    tokens = regexp_extract_all(concat_ws(" ", *text_cols), lit(WORD_PATTERN), 0)
    # Lowercase after tokenizing, because lowercasing can produce combining marks that aren't letters.
    return array_remove(split(lower(array_join(tokens, " ")), " "), "")
