"""CSV export and import of tag rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tagtide.operators import popularity
from tagtide.sources import ranking_csv, readers, schemas
from tagtide.sources.tables import AppendTable
from tagtide.workspace import checkpoint_eagerly, run_concurrently

IMPORTED_RANKINGS_SCHEMA = "export_id bigint, line_no bigint, tag string, count bigint"


def export_ranking(spark: SparkSession, store: str, export: str) -> DataFrame:
    """Write the store's full ranking to a new CSV directory and read it back."""
    ranking_csv.write_ranking(
        popularity.tag_counts(readers.read_articles(spark, store)), export
    )
    return ranking_csv.read_ranking(spark, export)


def import_rankings(
    spark: SparkSession, lines: str, table: str, quarantine: str
) -> DataFrame:
    """Load CSV lines into `table`, quarantine invalid ones and return each line's validity."""
    parsed = checkpoint_eagerly(
        ranking_csv.parse_lines(readers.read_csv_lines(spark, lines))
    )
    valid_table = AppendTable(spark, table, IMPORTED_RANKINGS_SCHEMA)
    quarantine_table = AppendTable(spark, quarantine, schemas.RANKING_CSV_LINES)
    run_concurrently(
        spark,
        lambda: valid_table.append_new(parsed.filter("is_valid"), ranking_csv.LINE_KEY),
        lambda: quarantine_table.append_new(
            parsed.filter(~col("is_valid")), ranking_csv.LINE_KEY
        ),
    )
    written = valid_table.read().unionByName(
        quarantine_table.read(), allowMissingColumns=True
    )
    is_valid = col("tag").isNotNull().alias("is_valid")
    return written.select("export_id", "line_no", is_valid, "tag", "count")
