"""Read and write tag rankings as CSV files with the header `Tag,Count`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    when,
)

from tagtide.operators.ordering import ranking_order

HEADER = ("Tag", "Count")
LINE_KEY = ["export_id", "line_no"]

# Quotes are escaped by doubling; backslashes and NUL are literal. Whitespace is preserved, and the
# line separator is explicit so that a carriage return inside a tag is not read as a line break.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TAG_COUNT_PATTERN = r'\A(?:([^,"]++)|"((?:[^"]++|"")++)"),("?)([0-9]{1,18})\3\z'


def write_ranking(counts: DataFrame, path: str) -> None:
    """Write `tag, count` rows to a new directory, in rank order across files sorted by name."""
    ranking = counts.orderBy(*ranking_order()).select("tag", "count").toDF(*HEADER)
    ranking.write.options(**_CSV_OPTIONS).csv(path)


def read_ranking(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported ranking from a CSV file or directory as `tag, count` rows."""
    reader = spark.read.schema("Tag string, Count bigint").options(**_CSV_OPTIONS)
    return reader.csv(path, multiLine=True, mode="FAILFAST").toDF("tag", "count")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate each raw ranking CSV line independently.

    Headers and empty lines are skipped. Other lines get an `is_valid` flag, plus `tag` and `count`
    if they contain exactly a non-empty tag and a count of 1 to 18 digits. Spark's CSV reader is too
    permissive for this: it repairs unclosed quotes and accepts signs and whitespace in numbers.
    """
    is_first_line = col("line_no") == 1
    line = regexp_replace("line_text", r"\r\z", "")
    line = when(is_first_line, regexp_replace(line, r"\A\x{FEFF}", "")).otherwise(line)
    is_header = is_first_line & (line == ",".join(HEADER))

    unquoted_tag, quoted_tag, count_str = (
        regexp_extract(line, _TAG_COUNT_PATTERN, group) for group in (1, 2, 4)
    )
    is_valid = count_str != ""
    records = lines.dropDuplicates(LINE_KEY).filter((line != "") & ~is_header)
    return records.withColumns(
        {
            "is_valid": is_valid,
            "tag": when(
                is_valid, concat(unquoted_tag, replace(quoted_tag, lit('""'), lit('"')))
            ),
            "count": when(is_valid, count_str.cast("bigint")),
        }
    )
