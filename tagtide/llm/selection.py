"""Filter rows using precomputed keep/drop decisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, bool_or, col, min_by, struct, xxhash64

from tagtide.operators.joins import lookup
from tagtide.workspace import stage


def filter_by_decisions(df: DataFrame, key: Column, decisions: DataFrame) -> DataFrame:
    """Return the rows of `df` marked as kept in `decisions` (`record_key`, `kept`).

    All columns are preserved. A key with both keep and drop decisions is deduplicated to one row.
    """
    decisions_by_key = decisions.groupBy("record_key").agg(
        bool_and("kept").alias("all_kept"), bool_or("kept").alias("one_kept")
    )
    keys_with_drops = stage(
        decisions_by_key.filter("NOT all_kept").select("record_key", "one_kept")
    )
    keyed = df.select(struct("*").alias("record"), key.alias("record_key"))
    result = lookup(keyed, keys_with_drops, ["record_key"], "anti", census=decisions)
    duplicate_keys = keys_with_drops.filter("one_kept")
    if not duplicate_keys.isEmpty():
        duplicates = lookup(
            keyed, duplicate_keys, ["record_key"], "semi", census=decisions
        )
        canonical = min_by("record", xxhash64(col("record").cast("string")))
        result = result.unionByName(
            duplicates.groupBy("record_key").agg(canonical.alias("record"))
        )
    return result.select("record.*")
