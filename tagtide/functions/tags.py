"""Column expressions for splitting and normalising tags.

Popularity rankings count *raw* tags, as written. Streaming jobs and the tag network count
*normalised* tags, which are lower-cased and trimmed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    split,
    transform,
)

# Delimiter for stored tags: a comma and any ASCII whitespace after it.
SEPARATOR = r",\s*"
# The streaming delimiter also consumes whitespace before the comma. It is matched only from the
# start of a whitespace run, so a long run without a comma is scanned only once.
STREAM_SEPARATOR = r"(?:(?<!\s)\s++)?,\s*"
# Characters trimmed during normalisation: U+0000 to U+0020. Non-breaking spaces are preserved.
TRIM_CHARS = "".join(map(chr, range(0x21)))
_TRIMMED_TAG_PATTERN = r"[^,\x00-\x20](?:[^,]*[^,\x00-\x20])?"


def or_empty(tags: Column) -> Column:
    """Replace a null tag array with an empty array."""
    return coalesce(tags, array().cast("array<string>"))


def split_tags(text: Column) -> Column:
    """Split comma-separated text, keeping empty elements. Null yields an empty array."""
    return or_empty(split(text, SEPARATOR))


def as_written(text: Column) -> Column:
    """Split on `SEPARATOR` into non-empty tags, keeping case, other whitespace and duplicates."""
    return array_remove(split_tags(text), "")


def normalize(tag: Column) -> Column:
    """Lower-case and trim a tag."""
    return btrim(lower(tag), lit(TRIM_CHARS))


def normalize_all(tags: Column) -> Column:
    """Normalise a tag array and drop null and empty tags, keeping order and duplicates."""
    return F.filter(transform(or_empty(tags), normalize), lambda tag: tag != "")


def split_and_normalize(text: Column) -> Column:
    """Split comma-separated text into normalised, non-empty tags, keeping order and duplicates."""
    return or_empty(regexp_extract_all(lower(text), lit(_TRIMMED_TAG_PATTERN), 0))


def tag_set(text: Column) -> Column:
    """Return the distinct normalised tags in comma-separated text."""
    return array_distinct(split_and_normalize(text))


def join_distinct(tags: Column) -> Column:
    """Deduplicate tags, sort them by code point and join them with `|`."""
    return array_join(sort_array(array_distinct(tags)), "|")
