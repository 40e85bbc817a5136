"""White space, placeholders and words in display text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "N/A"

# Unicode white space and the four ASCII separators. Zero-width characters are not among them.
_WHITESPACE_PATTERN = r"[ \t-\r\x1c-\x1f\x85\p{Z}]"

# Words that describe the pack rather than the product.
PACK_WORDS = ("kg", "g", "gm", "x", "pc", "pcs", "bunch")


def strip_text(text: Column) -> Column:
    """Strip all kinds of white space from both ends; ``trim`` only knows the plain space."""
    return F.regexp_replace(
        text,
        rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z",
        "",
    )


def collapse_spaces(text: Column) -> Column:
    """Turn each run of white space into one space and strip the ends, as a browser shows text."""
    # Most texts are printable ASCII with single spaces, and checking that is far cheaper than rewriting them.
    is_plain = text.rlike(r"\A[ -~]*+\z") & ~text.contains("  ")
    return F.trim(
        F.when(is_plain, text).otherwise(
            F.regexp_replace(text, f"{_WHITESPACE_PATTERN}++", " ")
        )
    )


def clean_text(text: Column) -> Column:
    """Collapse white space, and read an empty text or the placeholder as null."""
    return F.nullif(F.nullif(collapse_spaces(text), F.lit("")), F.lit(NOT_AVAILABLE))


def is_blank(text: Column) -> Column:
    """Whether ``clean_text`` would give null, without the cost of cleaning."""
    return text.isNull() | text.rlike(
        rf"\A{_WHITESPACE_PATTERN}*+(?:{NOT_AVAILABLE}{_WHITESPACE_PATTERN}*+)?\z"
    )


def tokenize_words(text: Column) -> Column:
    """The runs of letters and combining marks in a text, in order and in lower case."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}]+"), 0),
        lambda word: F.lower(word),
    )


def distinct_words(text: Column) -> Column:
    """The distinct words of a text."""
    return F.array_distinct(tokenize_words(text))


def product_words(title: Column) -> Column:
    """The sorted distinct words of a title, without those that only describe the pack."""
    return F.sort_array(F.array_except(tokenize_words(title), F.lit(list(PACK_WORDS))))
