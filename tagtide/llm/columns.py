"""Column expressions shared across operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    sha2,
    substring,
    transform,
    translate,
    unhex,
    when,
)

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def sanitize_utf8(text: Column | str) -> Column:
    """Make text safe for Python: replace null with an empty string, invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(or_empty(text))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    # `translate` is much slower than `lower`, which gives the same result on ASCII-only text.
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, _UPPER, _UPPER.lower())
    )


def record_key(*columns: str) -> Column:
    """Hash `columns` into a 16-byte join key that works even when ids are null or duplicated."""
    values = [col(name).cast("string") for name in columns]
    prefixed = [concat(octet_length(value), lit(":"), value) for value in values]
    digest = sha2(concat(*[coalesce(value, lit("-")) for value in prefixed]), 256)
    return unhex(substring(digest, 1, 32))


def document_key() -> Column:
    """Compute a document's `record_key` from `doc_id` and `text`."""
    return record_key("doc_id", "text")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division."""
    return call_function("div", dividend, lit(divisor))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, avoiding per-element evaluation in lambdas."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]
