"""Site lists: the exported site workbook and the tab-separated seed files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from littoral.functions.text import parse_decimal
from littoral.tables import read_table

# Positions of the used columns in a site workbook row.
COUNTRY_POS, NAME_POS, LON_POS, LAT_POS = 0, 3, 6, 7


def normalize_countries(countries: Iterable[str] | None) -> list[str] | None:
    if countries is None:
        return None
    return sorted({c.strip().upper() for c in countries})


def site_scan(sheet: DataFrame, countries: Iterable[str] | None = None) -> DataFrame:
    """Typed site rows from a workbook export, read by column position.

    Exact repeated rows count once; rows that differ in any column are all kept.
    ``countries`` (any case, any order) keeps the rows of those country codes;
    ``None`` keeps every country. Coordinates that are not plain dotted decimals
    become NULL and clear ``coords_valid``.
    """
    cols = sheet.columns
    country = F.upper(F.trim(F.col(cols[COUNTRY_POS])))
    wanted = normalize_countries(countries)
    rows = sheet
    if wanted is not None:
        rows = rows.filter(country.isin(wanted))
    lon = parse_decimal(F.col(cols[LON_POS]))
    lat = parse_decimal(F.col(cols[LAT_POS]))
    return (rows.distinct()
            .select(F.col("site_code"),
                    country.alias("countryCode"),
                    F.col(cols[NAME_POS]).alias("locationName"),
                    lon.alias("lon"),
                    lat.alias("lat"))
            .withColumn("coords_valid", F.col("lon").isNotNull() & F.col("lat").isNotNull()))


def seed_scan(lines: DataFrame) -> DataFrame:
    """Rows of tab-separated seed files given as one row per line.

    Only ``.csv`` files count; the header line and empty lines are skipped.
    Fields 3, 6 and 7 are the name, lon and lat; a coordinate that is missing or
    not a number becomes 0 and clears ``coords_valid``.
    """
    text = F.regexp_replace(F.col("line"), r"\r$", "")
    body = (lines.filter(F.col("file").endswith(".csv") & (F.col("line_no") > 1))
            .withColumn("text", text)
            .filter(F.col("text") != ""))
    fields = F.split(F.col("text"), "\t", -1)
    lon = parse_decimal(F.try_element_at(fields, F.lit(LON_POS + 1)))
    lat = parse_decimal(F.try_element_at(fields, F.lit(LAT_POS + 1)))
    return body.select(
        "file", "line_no",
        F.try_element_at(fields, F.lit(NAME_POS + 1)).alias("site_name"),
        F.coalesce(lon, F.lit(0.0)).alias("lon"),
        F.coalesce(lat, F.lit(0.0)).alias("lat"),
        (lon.isNotNull() & lat.isNotNull()).alias("coords_valid"))


def site_scan_job(spark: SparkSession, root: str) -> DataFrame:
    return site_scan(read_table(spark, root, "site_sheet"))


def seed_scan_job(spark: SparkSession, root: str) -> DataFrame:
    return seed_scan(read_table(spark, root, "seed_lines"))


# Result of site_scan_job over every country, stated in SQL (DuckDB dialect).
SITE_SCAN_SQL = r"""
SELECT site_code, upper(trim(country)) AS countryCode, site_name AS locationName,
       CASE WHEN regexp_full_match(lon, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
            THEN CAST(trim(lon) AS DOUBLE) END AS lon,
       CASE WHEN regexp_full_match(lat, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
            THEN CAST(trim(lat) AS DOUBLE) END AS lat,
       regexp_full_match(coalesce(lon, ''), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
       AND regexp_full_match(coalesce(lat, ''), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') AS coords_valid
FROM (SELECT DISTINCT * FROM site_sheet)
"""

# Result of seed_scan_job stated in SQL (DuckDB dialect).
SEED_SCAN_SQL = r"""
WITH body AS (
  SELECT file, line_no, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f
  FROM seed_lines
  WHERE file LIKE '%.csv' AND line_no > 1 AND regexp_replace(line, '\r$', '') <> ''),
parsed AS (
  SELECT file, line_no, f[4] AS site_name,
         CASE WHEN regexp_full_match(f[7], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
              THEN CAST(trim(f[7]) AS DOUBLE) END AS lon,
         CASE WHEN regexp_full_match(f[8], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
              THEN CAST(trim(f[8]) AS DOUBLE) END AS lat
  FROM body)
SELECT file, line_no, site_name, coalesce(lon, 0.0) AS lon, coalesce(lat, 0.0) AS lat,
       lon IS NOT NULL AND lat IS NOT NULL AS coords_valid
FROM parsed
"""
