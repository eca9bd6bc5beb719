"""Forecast the daily article count of each established tag.

A single tag's daily counts are too sparse to show weekly seasonality or a trend. Only the recent
level is therefore estimated per tag; seasonality and trend are pooled across all tags.
"""

import math
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, explode, lit, map_from_arrays

from tagtide.operators import catalog, timeline
from tagtide.workspace import checkpoint_eagerly

# Half-life of the exponential weights, which are applied to the full history.
HALF_LIFE_DAYS = 70
# The trend is the change from the level under this slower decay to the level under the faster one.
_SLOW_HALF_LIFE_DAYS = 105
# Each forecast day adds this fraction of the previous day's growth.
_TREND_DAMPING = 0.95


def forecast_volume(
    articles: DataFrame, origin: date, days: int = 28, min_articles: int = 10
) -> DataFrame:
    """Forecast articles per tag for `days` days from `origin`, using those published before it."""
    age = datediff(lit(origin), timeline.published_date()).alias("age")
    history = checkpoint_eagerly(
        catalog.explode_article_tags(articles, age)
        .filter(col("age") > 0)
        .groupBy("tag", "age")
        .count()
    )
    daily_totals = dict(history.groupBy("age").agg(F.sum("count")).collect())
    factors = map_from_arrays(
        lit([origin + timedelta(days=day) for day in range(days)]),
        lit(_day_factors(daily_totals, days)),
    )

    weighted_count = col("count") * F.pow(0.5, col("age") / HALF_LIFE_DAYS)
    return (
        history.groupBy("tag")
        .agg(F.sum("count").alias("n_articles"), F.sum(weighted_count).alias("level"))
        .filter(col("n_articles") >= min_articles)
        .select("tag", "level", explode(factors).alias("forecast_date", "factor"))
        .select(
            "tag", "forecast_date", (col("level") * col("factor")).alias("forecast")
        )
    )


def _day_factors(totals_by_age: dict[int, int], days: int) -> list[float]:
    """Return the per-day multipliers that convert a tag's weighted count into its forecast."""
    # Pad to whole weeks so that every weekday is represented.
    ages = np.arange(1, 7 * math.ceil(max(totals_by_age, default=1) / 7) + 1)
    totals = np.array([totals_by_age.get(age, 0) for age in ages.tolist()])
    steps = np.arange(days)
    fast = 0.5 ** (ages / HALF_LIFE_DAYS)
    slow = 0.5 ** (ages / _SLOW_HALF_LIFE_DAYS)

    weekday = -ages % 7
    weekday_means = (np.bincount(weekday, totals * slow) + 1) / np.bincount(
        weekday, slow
    )
    seasonality = (weekday_means / weekday_means.mean())[steps % 7]

    # Add one article per day and one week between the levels to smooth a sparse or short history.
    fast_level, slow_level = (
        np.average(totals, weights=decay) + 1 for decay in (fast, slow)
    )
    fast_age, slow_age = (np.average(ages, weights=decay) for decay in (fast, slow))
    growth_rate = math.log(fast_level / slow_level) / (slow_age - fast_age + 7)
    trend = np.exp(growth_rate * (fast_age + np.cumsum(_TREND_DAMPING**steps)))
    return (seasonality * trend / fast.sum()).tolist()
