"""Typed field accessors for parsed article documents. A field of the wrong type reads as null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    lit,
    map_keys,
    nullif,
    split,
)

from tagtide.functions import jsontext, tags, utc
from tagtide.functions.jsontext import field


def article_id(doc: Column) -> Column:
    """Extract `id` as an integer."""
    return jsontext.as_integer(field(doc, "id"))


def author_id(doc: Column) -> Column:
    """Extract `user.user_id` as an integer."""
    return jsontext.as_integer(field(doc, "user.user_id"))


def reactions(doc: Column) -> Column:
    """Extract `reactions` as an integer."""
    return jsontext.as_integer(field(doc, "reactions"))


def reading_minutes(doc: Column) -> Column:
    """Extract `reading_minutes` as an integer."""
    return jsontext.as_integer(field(doc, "reading_minutes"))


def title(doc: Column) -> Column:
    """Extract `title` as a string."""
    return jsontext.as_string(field(doc, "title"))


def body_text(doc: Column) -> Column:
    """Extract `body_text` as a string. Only full documents have this field."""
    return jsontext.as_string(field(doc, "body_text"))


def published_text(doc: Column) -> Column:
    """Extract `published_at` for storage: strings are unchanged and numbers become strings."""
    value = field(doc, "published_at")
    return coalesce(jsontext.as_string(value), jsontext.number_text(value))


def published_time(doc: Column) -> Column:
    """Parse `published_at` as a UTC timestamp, or return null if it is invalid."""
    return utc.parse_instant(jsontext.as_string(field(doc, "published_at")))


def field_count(doc: Column) -> Column:
    """Count top-level fields, including null ones. Return 0 if the document is not an object."""
    return coalesce(array_size(map_keys(jsontext.as_map(doc))), lit(0)).cast("bigint")


def tag_list(doc: Column) -> Column:
    """Extract `tag_list` as an array of strings."""
    return jsontext.as_string_array(field(doc, "tag_list"))


def tags_text(doc: Column) -> Column:
    """Extract `tags` for storage: scalars become strings and string arrays are comma-joined."""
    value = field(doc, "tags")
    return coalesce(
        jsontext.scalar_text(value), array_join(jsontext.as_string_array(value), ", ")
    )


def store_columns(doc: Column) -> dict[str, Column]:
    """Return the columns stored alongside a document so that most scans can skip parsing it."""
    return {
        "tags": tags_text(doc),
        "tag_list": tag_list(doc),
        "published_at": published_text(doc),
    }


def split_stream_tags(doc: Column) -> Column:
    """Extract `tags` for streaming: split a scalar on commas, or return a string array as is.

    Whitespace around commas is removed, and an empty string yields an empty array.
    """
    value = field(doc, "tags")
    split_scalar = split(
        nullif(jsontext.scalar_text(value), lit("")), tags.STREAM_SEPARATOR
    )
    return tags.or_empty(coalesce(split_scalar, jsontext.as_string_array(value)))
