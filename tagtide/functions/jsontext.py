"""Strictly typed access to JSON documents without a fixed schema.

`from_json` coerces types: it reads `["a", 1]` as two strings and cannot distinguish a missing field
from a null one. Documents are therefore parsed into variants, and a value is extracted only if it
has the expected JSON type. A missing field is SQL null, while a JSON null is a regular value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    create_map,
    explode,
    lit,
    regexp_replace,
    replace,
    schema_of_variant,
    sort_array,
    substring,
    to_json,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

_SPACE = r"[ \t\n\r]*+"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_UP_TO_WHOLE_DECIMAL = rf'\G((?:[^".]++|{_STRING}|\.(?!0++(?![\deE])))*+\.0++)'
_CONTAINER_OR_LONE_SCALAR = rf"\A{_SPACE}(?:[\[{{]|(?:{_STRING}|[\w.+-]++){_SPACE}\z)"

# Private-use character that marks the values `parse_verbatim` escapes before parsing.
_ESCAPE_MARKER = "\ue000"
_MAYBE_NEEDS_ESCAPING = rf"[\\{_ESCAPE_MARKER}](?:u[dDeE]|(?<={_ESCAPE_MARKER}))"
_SAFE_ESCAPE = r"\\u[dD][89abAB]..\\u[dD][c-fC-F]..|\\(?!u[dD][89a-fA-F]|u[eE]000)."
_UP_TO_UNSAFE_ESCAPE = rf"\G((?:[^\\]++|{_SAFE_ESCAPE})*+)\\u(\p{{XDigit}}{{4}})"
_UP_TO_ESCAPE_MARKER = rf"\G((?:[^\\{_ESCAPE_MARKER}]++|\\.)*+){_ESCAPE_MARKER}"
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
_SAFE_INTEGER = r"-?+\d{1,38}+(?![\d.eE])"
_UP_TO_UNSAFE_NUMBER = (
    rf'\G((?:[^"\d-]++|{_STRING}|{_SAFE_INTEGER})*+)({_NUMBER})(?!{_SPACE}:)'
)


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated only once per row.

    The optimizer inlines a regular column's expression into every filter that references it, but
    it cannot inline through a generator.
    """
    return explode(array(value))


def parse(text: Column) -> Column:
    """Parse standard JSON into a variant, ignoring any text after the first value.

    Return null for null, truncated or single-quoted input and for objects with duplicate keys.
    """
    # A variant serialises the decimal 1.0 as 1, which would be read back as an integer.
    # Adding an exponent stores the number as a double and preserves its fractional part.
    with_exponents = regexp_replace(text, _UP_TO_WHOLE_DECIMAL, "$1e0")
    return try_parse_json(when(text.contains(".0"), with_exponents).otherwise(text))


def parse_verbatim(text: Column) -> Column:
    """Parse like `parse`, but so that extracted values round-trip through `serialize_verbatim`.

    Variants round numbers and cannot represent unpaired surrogates, so those escapes and all
    numbers other than plain integers are encoded as marker-prefixed strings. Only the integers
    and the structure of the result are safe to read directly.
    """
    markers_escaped = regexp_replace(text, _UP_TO_ESCAPE_MARKER, r"$1\\ue000")
    escaped = regexp_replace(
        markers_escaped, _UP_TO_UNSAFE_ESCAPE, f"$1{_ESCAPE_MARKER}u$2"
    )
    text = when(text.rlike(_MAYBE_NEEDS_ESCAPING), escaped).otherwise(text)
    return try_parse_json(
        regexp_replace(text, _UP_TO_UNSAFE_NUMBER, f'$1"{_ESCAPE_MARKER}n$2"')
    )


def serialize_verbatim(value: Column) -> Column:
    """Serialise a `parse_verbatim` value to JSON, restoring the original numbers and escapes."""
    text = to_json(value)
    numbers_restored = regexp_replace(text, f'"{_ESCAPE_MARKER}n([^"]*+)"', "$1")
    restored = replace(numbers_restored, lit(f"{_ESCAPE_MARKER}u"), lit("\\u"))
    return when(text.contains(_ESCAPE_MARKER), restored).otherwise(text)


def is_well_formed(text: Column, parsed: Column) -> Column:
    """Check that `text` parsed as valid JSON. Only objects and arrays may have trailing content."""
    return parsed.isNotNull() & text.rlike(_CONTAINER_OR_LONE_SCALAR)


def field(value: Column, path: str) -> Column:
    """Return the variant at a dotted path, or null if the path is missing."""
    return try_variant_get(value, f"$.{path}", "variant")


def has_field(value: Column, path: str) -> Column:
    """Check whether the field is present, even if its value is JSON null."""
    return field(value, path).isNotNull()


def is_object(value: Column) -> Column:
    """Check whether the value is a JSON object. Return false for SQL null."""
    return value.try_cast("struct<>").isNotNull()


def array_length(value: Column) -> Column:
    """Return the length of a JSON array, or null for other types."""
    return array_size(value.try_cast("array<struct<>>"))


def elements(value: Column) -> Column:
    """Return the elements of a JSON array as variants, or null for other types."""
    return value.try_cast("array<variant>")


def as_map(value: Column) -> Column:
    """Return a JSON object's top-level fields as a map of variants, or null for other types."""
    return value.try_cast("map<string, variant>")


def json_type(value: Column) -> Column:
    """Return the JSON type name: null, boolean, number, string, array or object."""
    type_names = {
        "VOID": "null",
        "BOOL": "boolean",
        "STRI": "string",
        "ARRA": "array",
        "OBJE": "object",
    }
    lookup = create_map(*[lit(text) for entry in type_names.items() for text in entry])
    type_name = try_element_at(lookup, substring(schema_of_variant(value), 1, 4))
    return when(value.isNotNull(), coalesce(type_name, lit("number")))


def as_integer(value: Column) -> Column:
    """Return a 64-bit integer written without a fraction or exponent, or null otherwise."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_string(value: Column) -> Column:
    """Return an unescaped JSON string, or null for other types."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def is_string_array(value: Column) -> Column:
    """Check whether the value is an array that is empty or contains only strings."""
    # An array's schema does not reveal JSON nulls. They sort first, so check the first element.
    sorted_head = F.slice(sort_array(value.try_cast("array<string>")), 1, 1)
    has_expected_type = schema_of_variant(value).isin("ARRAY<STRING>", "ARRAY<VOID>")
    return has_expected_type & (sorted_head != array(lit(None)))


def as_string_array(value: Column) -> Column:
    """Return the value if it is an array of strings, or null otherwise."""
    return when(is_string_array(value), value.try_cast("array<string>"))


def number_text(value: Column) -> Column:
    """Return a JSON number as a string, or null for other types."""
    variant_type = schema_of_variant(value)
    as_double = value.try_cast("double")
    as_decimal = as_double.try_cast("decimal(17, 1)")
    return when(
        (variant_type == "DOUBLE") & (as_decimal == as_double),
        as_decimal.cast("string"),
    ).when(variant_type.rlike("^(BIGINT|DOUBLE|DECIMAL)"), value.try_cast("string"))


def scalar_text(value: Column) -> Column:
    """Return a JSON string, number or boolean as a string, or null for other types."""
    is_string_or_boolean = schema_of_variant(value).isin("STRING", "BOOLEAN")
    return when(is_string_or_boolean, value.try_cast("string")).otherwise(
        number_text(value)
    )
