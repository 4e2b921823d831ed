"""Text helpers for the bag-of-words jobs.

Tokens are the lower-cased text split at every character other than an ASCII
letter, digit or underscore; empty pieces are dropped and NULL text has no
tokens.  Non-ASCII letters therefore split words.

Each helper is written once as Spark SQL text, so the same expression serves
DataFrame code (through ``F.expr``) and a saved ``SQLTransformer`` stage.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of ASCII word characters; everything else separates tokens.
WORD_PATTERN = "[A-Za-z0-9_]+"

# Stop words of the text classification job.  This list replaces the default
# English list, so words such as "a", "of" and "on" are kept.
STOP_WORDS = ["http", "https", "amp", "rt", "t", "c", "the"]

# White space removed from both ends by trimming: space, tab, line feed,
# vertical tab, form feed and carriage return.
_WHITESPACE_SQL = "concat(' ', char(9), char(10), char(11), char(12), char(13))"


def trim_sql(col: str) -> str:
    return f"btrim({col}, {_WHITESPACE_SQL})"


def tokens_sql(col: str) -> str:
    return f"regexp_extract_all(lower(coalesce({col}, '')), '{WORD_PATTERN}', 0)"


def drop_stop_words_sql(tokens: str, words: list[str] | None = None) -> str:
    stop = ", ".join(f"'{w.lower()}'" for w in (STOP_WORDS if words is None else words))
    return f"filter({tokens}, w -> NOT coalesce(lower(w) IN ({stop}), false))"


def filtered_sql(col: str, words: list[str] | None = None) -> str:
    return drop_stop_words_sql(tokens_sql(col), words)


def label_sql(col: str) -> str:
    cleaned = f"upper({trim_sql(col)})"
    return f"CASE WHEN {cleaned} <> '' THEN {cleaned} END"


def clean_trim(col: Column | str) -> Column:
    """Remove white space (not only spaces) from both ends."""
    return F.expr(trim_sql(_name(col)))


def word_tokens(col: Column | str) -> Column:
    """Lower-case word tokens; NULL gives an empty array."""
    return F.expr(tokens_sql(_name(col)))


def drop_stop_words(tokens: Column | str, words: list[str] | None = None) -> Column:
    """Remove stop words (compared ignoring case) from a token array; order,
    repeats and NULL entries stay."""
    return F.expr(drop_stop_words_sql(_name(tokens), words))


def filtered_tokens(col: Column | str, words: list[str] | None = None) -> Column:
    """Word tokens without stop words (compared ignoring case); order and repeats stay."""
    return F.expr(filtered_sql(_name(col), words))


def label_text(col: Column | str) -> Column:
    """Class label: trimmed and upper-cased; NULL when empty."""
    return F.expr(label_sql(_name(col)))


def is_blank(col: Column | str) -> Column:
    """True when the text is NULL or empty after trimming."""
    return F.coalesce(clean_trim(col) == "", F.lit(True))


def _name(col: Column | str) -> str:
    if isinstance(col, str):
        return ".".join(f"`{part}`" for part in col.split("."))
    raise TypeError("pass the column name; these helpers build SQL text")
