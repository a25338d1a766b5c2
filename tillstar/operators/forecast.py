"""Weekly net sales per store and product category, forecast from the weeks before a cutoff.

Every series gets the same small model: a level, the mean of its recent weeks with older
weeks weighing less, moved with the season. The season is taken from all stores together,
as the category's sales in the same weeks a year earlier against its level at that time,
because one store's year-old week says little. Each week is taken with its neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import date_from_sk

SERIES = ["store_id", "category_name"]
HALF_LIFE = 26      # weeks after which a week weighs half
SEASON_TRUST = 0.5  # share of the category's seasonal movement that a forecast follows
YEAR = 52           # weeks
NEIGHBOURS = 2      # weeks on either side that smooth a seasonal week


def weekly_sales(sales: DataFrame, cutoff: str) -> DataFrame:
    """Net sales per series and week; week 1 begins at the cutoff, week 0 ends before it."""
    week = F.floor(F.datediff(date_from_sk("date_sk"), F.lit(cutoff).cast("date")) / 7) + 1
    return sales.where("store_id <> -1").groupBy(*SERIES, week.cast("int").alias("week")).agg(
        F.sum("net_amount").alias("net"))


def _level(net: Column, age: Column, weeks: int) -> Column:
    """Weighted mean over ``weeks`` weeks, those without sales included; ``age`` counts back from 0."""
    decay = 0.5 ** (1 / HALF_LIFE)
    weight = F.when(age >= 0, F.pow(F.lit(decay), age)).otherwise(0.0)
    return F.sum(net.cast("double") * weight) * ((1 - decay) / (1 - decay ** weeks))


def forecast_sales(sales: DataFrame, cutoff: str = "2025-10-01", weeks: int = 13) -> DataFrame:
    """Forecast and actual net sales of each series with sales before the cutoff, week by week.

    ``sales`` are fact lines with ``category_name``. Lines sold from the cutoff on enter
    ``actual_net`` only.
    """
    weekly = weekly_sales(sales, cutoff)
    past = weekly.where("week <= 0")
    first_week = past.agg(F.min("week")).first()[0] or 0
    length = 1 - first_week
    levels = past.groupBy(*SERIES).agg(_level(F.col("net"), -F.col("week"), length).alias("level"))
    categories = past.groupBy("category_name", "week").agg(F.sum("net").alias("net"))
    year_ago = categories.groupBy("category_name").agg(
        _level(F.col("net"), -F.col("week") - YEAR, max(length - YEAR, 1)).alias("level_then"))
    around = F.explode(F.sequence(F.col("week") + YEAR - NEIGHBOURS, F.col("week") + YEAR + NEIGHBOURS))
    season = (categories.where(F.lit(length > YEAR + weeks)).select("category_name", "net", around.alias("week"))
              .where(F.col("week").between(1, weeks)).groupBy("category_name", "week")
              .agg((F.sum("net").cast("double") / (2 * NEIGHBOURS + 1)).alias("usual"))
              .join(year_ago, "category_name").where("level_then > 0")
              .select("category_name", "week", (F.col("usual") / F.col("level_then")).alias("factor")))
    grid = levels.select("*", F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("week"))
    moved = 1 + SEASON_TRUST * (F.coalesce("factor", F.lit(1.0)) - 1)
    start = F.date_add(F.lit(cutoff).cast("date"), 7 * (F.col("week") - 1))
    return (grid.join(season, ["category_name", "week"], "left")
            .join(weekly.where(F.col("week").between(1, weeks)), [*SERIES, "week"], "left")
            .select(start.alias("week_start"), *SERIES,
                    F.greatest(F.col("level") * moved, F.lit(0.0)).alias("forecast_net"),
                    F.coalesce("net", F.lit(0)).cast("decimal(22,2)").alias("actual_net")))


def forecast_errors(sales: DataFrame, forecasts: DataFrame, cutoff: str = "2025-10-01") -> DataFrame:
    """Sums of squared differences: of the forecasts, and of repeating each series' last week."""
    last = weekly_sales(sales, cutoff).where("week = 0").select(*SERIES, F.col("net").alias("last_net"))
    actual = F.col("actual_net").cast("double")
    return forecasts.join(last, SERIES, "left").agg(
        F.sum(F.pow(F.col("forecast_net") - actual, 2)).alias("forecast_error"),
        F.sum(F.pow(F.coalesce("last_net", F.lit(0)).cast("double") - actual, 2)).alias("repeated_week_error"))
