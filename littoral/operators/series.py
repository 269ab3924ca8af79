"""Time series of stored observations: change, trend, alerts and summaries.

A site is (countryCode, locationName), compared exactly. The series keeps one
document per site and date (the least _id) among documents with a valid date
and water measures. De-duplication is an aggregation, so a site with many
copies is reduced by partial aggregates before any shuffle, and the per-site
windows then see at most one row per date.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from littoral.functions.dates import parse_iso_date
from littoral.operators.store import read_docs

SITE = ["countryCode", "locationName"]


def site_series(docs: DataFrame) -> DataFrame:
    """One document per site and date: the least _id, with a parsed date."""
    valid = (docs.withColumn("day", parse_iso_date(F.col("date")))
             .filter(F.col("day").isNotNull() & F.col("water_squareMeters").isNotNull()
                     & F.col("water_percentage").isNotNull()))
    best = valid.groupBy(*SITE, "day").agg(F.min_by(
        F.struct("_id", F.col("geoPosition.lon").alias("lon"), F.col("geoPosition.lat").alias("lat"),
                 "water_squareMeters", "water_percentage"), F.col("_id")).alias("d"))
    return best.select(*SITE, F.col("day").alias("date"), "d.*")


def water_change(series: DataFrame) -> DataFrame:
    """Change in water area and share since the site's previous and first observation."""
    w = Window.partitionBy(*SITE).orderBy("date")
    prev = F.lag
    return series.select(
        *SITE, "date", "water_percentage",
        prev("date").over(w).alias("prev_date"),
        F.datediff(F.col("date"), prev("date").over(w)).alias("days_since_prev"),
        (F.col("water_squareMeters") - prev("water_squareMeters").over(w)).alias("water_delta_m2"),
        (F.col("water_percentage") - prev("water_percentage").over(w)).alias("water_delta_share"),
        F.when(F.row_number().over(w) > 1,
               F.col("water_percentage") - F.first("water_percentage").over(
                   w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .alias("first_delta_share"))


def water_trend(series: DataFrame) -> DataFrame:
    """Trailing mean and median of three, and a least-squares line per site, clamped to 0-1."""
    w = Window.partitionBy(*SITE).orderBy("date")
    last3 = w.rowsBetween(-2, Window.currentRow)
    whole = Window.partitionBy(*SITE)
    day = F.unix_date(F.col("date")).cast("double")
    s = series.select(
        *SITE, "date", "water_percentage",
        F.avg("water_percentage").over(last3).alias("mean3"),
        F.array_sort(F.collect_list("water_percentage").over(last3)).alias("_w"),
        F.regr_slope(F.col("water_percentage"), day).over(whole).alias("slope"),
        F.regr_intercept(F.col("water_percentage"), day).over(whole).alias("intercept"),
        day.alias("_day"))
    n = F.size("_w")
    median = F.when(n % 2 == 1, F.element_at("_w", (n / 2 + 1).cast("int"))).otherwise(
        (F.element_at("_w", (n / 2).cast("int")) + F.element_at("_w", (n / 2 + 1).cast("int"))) / 2)
    fitted = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * F.col("_day")))
    return s.select(*SITE, "date", "mean3", median.alias("median3"), "slope", "intercept",
                    F.when(F.col("slope").isNotNull(), fitted).alias("fitted"))


FORECAST_MONTHS = 12
_FORECAST_TYPE = ("countryCode string, locationName string, month date, forecast double, "
                  "trend_per_year double, rmse double, observations bigint")


def _forecast_site(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Fit level, trend and yearly cycle to one site and evaluate them on coming month starts."""
    def terms(dates: pd.Series) -> np.ndarray:
        years = (pd.to_datetime(dates) - pd.Timestamp("1970-01-01")).dt.days.to_numpy() / 365.25
        return np.column_stack([np.ones(len(years)), years - middle,
                                np.sin(2 * np.pi * years), np.cos(2 * np.pi * years)])

    middle = (pd.to_datetime(rows["date"]) - pd.Timestamp("1970-01-01")).dt.days.mean() / 365.25
    share = rows["water_percentage"].to_numpy()
    known = terms(rows["date"])
    fit = np.linalg.lstsq(known, share, rcond=None)[0]
    start = pd.to_datetime(rows["date"]).max().to_period("M") + 1
    months = pd.Series(pd.period_range(start, periods=FORECAST_MONTHS, freq="M").to_timestamp())
    return pd.DataFrame({
        "countryCode": key[0], "locationName": key[1], "month": months.dt.date,
        "forecast": np.clip(terms(months) @ fit, 0, 1), "trend_per_year": fit[1],
        "rmse": np.sqrt(np.mean((share - known @ fit) ** 2)), "observations": len(rows)})


def water_forecast(series: DataFrame) -> DataFrame:
    """Water share of each site for the twelve months after its latest observation.

    The share is fitted by least squares as a line plus a yearly sine and cosine.
    Sites need 8 dates in 4 calendar months over a year; the others have no rows.
    A site has one row per date, so its group stays small.
    """
    enough = (series.groupBy(*SITE).agg(
        F.count("*").alias("n"), F.count_distinct(F.month("date")).alias("months"),
        F.datediff(F.max("date"), F.min("date")).alias("days"))
        .filter("n >= 8 and months >= 4 and days >= 365"))
    site = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in SITE]
    return (series.join(enough.select(*[F.col(c).alias(f"_{c}") for c in SITE]), site[0] & site[1], "left_semi")
            .select(*SITE, "date", "water_percentage").groupBy(*SITE)
            .applyInPandas(_forecast_site, _FORECAST_TYPE))


def water_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return water_forecast(site_series(read_docs(spark, root)))


def water_change_alerts(changes: DataFrame, threshold: float = 0.05,
                        max_gap_days: int = 30) -> DataFrame:
    """Observations whose water share moved more than ``threshold`` since a recent previous one."""
    return (changes.filter((F.abs("water_delta_share") > threshold)
                           & (F.col("days_since_prev") <= max_gap_days))
            .select(*SITE, "date", "water_delta_share",
                    F.when(F.col("water_delta_share") > 0, F.lit("gain")).otherwise(F.lit("loss"))
                    .alias("direction")))


def country_water_summary(series: DataFrame) -> DataFrame:
    """Per country and month: sites, observations, mean water share and total water area."""
    return (series.withColumn("month", F.trunc("date", "month"))
            .groupBy("countryCode", "month")
            .agg(F.countDistinct("locationName").alias("sites"),
                 F.count(F.lit(1)).alias("observations"),
                 F.avg("water_percentage").alias("avg_water_share"),
                 F.sum("water_squareMeters").cast("long").alias("total_water_m2")))


def site_latest(series: DataFrame) -> DataFrame:
    """The latest observation of each site and the site's observation count."""
    return (series.groupBy(*SITE)
            .agg(F.max_by(F.struct("date", "lon", "lat", "water_percentage"), F.col("date")).alias("l"),
                 F.count(F.lit(1)).alias("observations"))
            .select(*SITE, "l.date", "l.lon", "l.lat", "l.water_percentage", "observations"))


def _series(spark: SparkSession, root: str) -> DataFrame:
    return site_series(read_docs(spark, root))


def water_change_job(spark: SparkSession, root: str) -> DataFrame:
    return water_change(_series(spark, root))


def water_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return water_trend(_series(spark, root))


def water_change_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    return water_change_alerts(water_change(_series(spark, root)))


def country_water_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return country_water_summary(_series(spark, root))


def site_latest_job(spark: SparkSession, root: str) -> DataFrame:
    return site_latest(_series(spark, root))


_SERIES_SQL = r"""
  SELECT countryCode, locationName, date, water_squareMeters, water_percentage, lon, lat
  FROM (SELECT countryCode, locationName, CAST(date AS DATE) AS date, water_squareMeters,
               water_percentage, geoPosition.lon AS lon, geoPosition.lat AS lat,
               row_number() OVER (PARTITION BY countryCode, locationName, CAST(date AS DATE)
                                  ORDER BY _id) AS n
        FROM observation_docs
        WHERE regexp_full_match(coalesce(date, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
          AND water_squareMeters IS NOT NULL AND water_percentage IS NOT NULL)
  WHERE n = 1
"""

# Result of water_change_job stated in SQL (DuckDB dialect).
WATER_CHANGE_SQL = r"""
WITH s AS (""" + _SERIES_SQL + r""")
SELECT countryCode, locationName, date, water_percentage,
       lag(date) OVER w AS prev_date,
       CAST(date - lag(date) OVER w AS INTEGER) AS days_since_prev,
       water_squareMeters - lag(water_squareMeters) OVER w AS water_delta_m2,
       water_percentage - lag(water_percentage) OVER w AS water_delta_share,
       CASE WHEN row_number() OVER w > 1
            THEN water_percentage - first_value(water_percentage) OVER w END AS first_delta_share
FROM s
WINDOW w AS (PARTITION BY countryCode, locationName ORDER BY date)
"""

# Result of country_water_summary_job stated in SQL (DuckDB dialect).
COUNTRY_WATER_SUMMARY_SQL = r"""
WITH s AS (""" + _SERIES_SQL + r""")
SELECT countryCode, CAST(date_trunc('month', date) AS DATE) AS month,
       count(DISTINCT locationName) AS sites, count(*) AS observations,
       avg(water_percentage) AS avg_water_share, CAST(sum(water_squareMeters) AS BIGINT) AS total_water_m2
FROM s GROUP BY 1, 2
"""

# Result of site_latest_job stated in SQL (DuckDB dialect).
SITE_LATEST_SQL = r"""
WITH s AS (""" + _SERIES_SQL + r""")
SELECT countryCode, locationName, max(date) AS date, arg_max({'lon': lon}, date).lon AS lon,
       arg_max({'lat': lat}, date).lat AS lat, arg_max(water_percentage, date) AS water_percentage,
       count(*) AS observations
FROM s GROUP BY 1, 2
"""
