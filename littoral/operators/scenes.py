"""Scene selection: filter, match to requests, rank, cover, band files, fetch plan."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from littoral.functions import geo
from littoral.functions.dates import utc_date
from littoral.functions.polygons import Poly, cover_walk, open_ring, ring_fault
from littoral.operators.sites import band_resolution, site_requests, site_rows, skip_processed
from littoral.sources.catalog import catalog_scan, scenes_with_rings
from littoral.sources.manifests import manifest_scan
from littoral.tables import read_table

REQUEST_KEY = ["site_code", "date"]


def catalog_filter(scenes: DataFrame, product_type: str, window_from, window_to,
                   platform: str = "Sentinel-2", cloud_min: float = 0.0,
                   cloud_max: float = 80.0) -> DataFrame:
    """Scenes of one platform and product type sensed in [from, to) within a cloud range."""
    day = utc_date(F.col("sensing_ts"))
    return scenes.filter(
        (F.col("platform") == platform) & (F.col("product_type") == product_type)
        & (day >= F.lit(window_from).cast("date")) & (day < F.lit(window_to).cast("date"))
        & F.col("cloud_pct").between(cloud_min, cloud_max))


def _cells(lo, hi, size: float):
    return F.sequence(F.floor(lo / size).cast("int"), F.floor(hi / size).cast("int"))


def scene_match(requests: DataFrame, scenes: DataFrame, cloud_min: float = 0.0,
                cloud_max: float = 80.0, platform: str = "Sentinel-2",
                cell_deg: float = 1.0) -> DataFrame:
    """Pairs of request and scene of its level, in its window, whose footprint meets its box.

    Both sides are spread over grid cells of ``cell_deg`` degrees and the
    request window over its days, so the pairing is an equi-join on
    (level, cell, day); a pair spanning several cells is kept only in the cell
    holding the lower-left corner of the two boxes' overlap. The exact ring
    test runs on the surviving pairs. Scenes near 180 degrees of longitude are
    looked for on both sides of it.
    """
    turned = F.filter(F.array(*map(F.lit, (-360.0, 0.0, 360.0))),
                      lambda t: (F.col("xmax") + t >= -181) & (F.col("xmin") + t <= 181))
    s = (scenes.filter((F.col("platform") == platform) & (F.size("ring") > 0)
                       & F.col("cloud_pct").between(cloud_min, cloud_max))
         .withColumn("turn", F.explode(turned))
         .select("scene_id", "level",
                 F.transform("ring", lambda p: geo.point(p["lon"] + F.col("turn"), p["lat"])).alias("ring"),
                 (F.col("xmin") + F.col("turn")).alias("s_xmin"), F.col("ymin").alias("s_ymin"),
                 (F.col("xmax") + F.col("turn")).alias("s_xmax"), F.col("ymax").alias("s_ymax"),
                 utc_date(F.col("sensing_ts")).alias("day"))
         .withColumn("cx", F.explode(_cells(F.col("s_xmin"), F.col("s_xmax"), cell_deg)))
         .withColumn("cy", F.explode(_cells(F.col("s_ymin"), F.col("s_ymax"), cell_deg))))
    r = (requests.select(*REQUEST_KEY, "level", "window_from", "window_to",
                         "xmin", "ymin", "xmax", "ymax")
         .withColumn("day", F.explode(F.sequence(
             F.col("window_from"), F.date_sub(F.col("window_to"), 1))))
         .filter(F.col("day") < F.col("window_to"))
         .withColumn("cx", F.explode(_cells(F.col("xmin"), F.col("xmax"), cell_deg)))
         .withColumn("cy", F.explode(_cells(F.col("ymin"), F.col("ymax"), cell_deg))))
    pairs = r.join(s, ["level", "day", "cx", "cy"])
    lo_x = F.greatest(F.col("xmin"), F.col("s_xmin"))
    lo_y = F.greatest(F.col("ymin"), F.col("s_ymin"))
    boxes_meet = ((F.col("xmin") <= F.col("s_xmax")) & (F.col("s_xmin") <= F.col("xmax"))
                  & (F.col("ymin") <= F.col("s_ymax")) & (F.col("s_ymin") <= F.col("ymax")))
    home_cell = ((F.floor(lo_x / cell_deg) == F.col("cx"))
                 & (F.floor(lo_y / cell_deg) == F.col("cy")))
    exact = geo.ring_meets_box(F.col("ring"), F.col("xmin"), F.col("ymin"),
                               F.col("xmax"), F.col("ymax"))
    return pairs.filter(boxes_meet & home_cell & exact).select(*REQUEST_KEY, "scene_id")


def scene_rank(pairs: DataFrame, scenes: DataFrame, prefer_clear: bool = False) -> DataFrame:
    """pick_order 1..n per request: latest ingestion first, then cloud cover, then id."""
    cloud = F.col("cloud_pct").asc() if prefer_clear else F.col("cloud_pct").desc()
    w = Window.partitionBy(*REQUEST_KEY).orderBy(F.col("ingestion_ts").desc(), cloud,
                                                 F.col("scene_id").asc())
    return (pairs.join(scenes.select("scene_id", "ingestion_ts", "cloud_pct"), "scene_id")
            .withColumn("pick_order", F.row_number().over(w).cast("int"))
            .select(*REQUEST_KEY, "scene_id", "pick_order"))


_COVER_TYPE = T.StructType([
    T.StructField("picked", T.ArrayType(T.StructType([
        T.StructField("scene_id", T.StringType()), T.StructField("pick_order", T.IntegerType())]))),
    T.StructField("complete", T.BooleanType())])


def _footprint(ring, lon: float) -> Poly:
    """Footprint polygon on the turn of longitudes closest to ``lon``; empty if it has a fault."""
    if any(p["lon"] is None or p["lat"] is None for p in ring):
        return []
    turn = 360.0 * round((lon - ring[0]["lon"]) / 360.0)
    poly = open_ring([(p["lon"] + turn, p["lat"]) for p in ring])
    return [] if ring_fault(poly) else poly


@F.pandas_udf(_COVER_TYPE)
def _cover_udf(candidates: pd.Series, xmin: pd.Series, ymin: pd.Series,
               xmax: pd.Series, ymax: pd.Series) -> pd.DataFrame:
    picked_col, complete_col = [], []
    for cands, x0, y0, x1, y1 in zip(candidates, xmin, ymin, xmax, ymax):
        box = [(x0, y0), (x1, y0), (x1, y1), (x0, y1)]
        cands = list(cands)
        polys = [_footprint(c["ring"], x0) for c in cands]
        chosen, complete = cover_walk(box, polys)
        picked_col.append([{"scene_id": cands[i]["scene_id"],
                            "pick_order": int(cands[i]["pick_order"])} for i in chosen])
        complete_col.append(bool(complete) and bool(chosen))
    return pd.DataFrame({"picked": picked_col, "complete": complete_col})


def scene_cover(ranked: DataFrame, scenes: DataFrame, requests: DataFrame) -> DataFrame:
    """Scenes selected per request in pick order until the box is covered.

    A scene whose footprint crosses itself covers nothing (see ``footprint_errors``).
    """
    cands = (ranked.join(scenes.select("scene_id", "ring"), "scene_id")
             .groupBy(*REQUEST_KEY)
             .agg(F.array_sort(F.collect_list(F.struct("pick_order", "scene_id", "ring")))
                  .alias("cands")))
    boxes = requests.select(*REQUEST_KEY, "xmin", "ymin", "xmax", "ymax")
    walked = cands.join(boxes, REQUEST_KEY).select(
        *REQUEST_KEY, _cover_udf("cands", "xmin", "ymin", "xmax", "ymax").alias("c"))
    return walked.select(*REQUEST_KEY, F.explode("c.picked").alias("p"),
                         F.col("c.complete").alias("complete")
                         ).select(*REQUEST_KEY, "p.scene_id", "p.pick_order", "complete")


def asset_lookup(cover: DataFrame, scenes: DataFrame, assets: DataFrame,
                 bands: list[str], resolution: int = 10, derive: bool = True) -> DataFrame:
    """Band file of each selected scene and band; 'missing' when the manifest has none."""
    wanted = (cover.select(*REQUEST_KEY, "scene_id")
              .join(scenes.select("scene_id", "level"), "scene_id")
              .withColumn("band", F.explode(F.array(*[F.lit(b) for b in bands])))
              .withColumn("asked_m", F.lit(resolution)))
    wanted = band_resolution(wanted, derive)
    files = (assets.filter(F.col("error").isNull())
             .select(F.col("uuid").alias("scene_id"), F.col("band").alias("a_band"),
                     F.col("resolution_m").alias("a_res"), "position", F.col("file").alias("a_file")))
    cond = ((wanted["scene_id"] == files["scene_id"]) & (wanted["band"] == files["a_band"])
            & ((wanted["level"] == "1C") | (wanted["read_m"] == files["a_res"])))
    joined = wanted.join(files, cond, "left").drop(files["scene_id"])
    key = [*REQUEST_KEY, "scene_id", "band"]
    return (joined.groupBy(*key, "read_m")
            .agg(F.min_by("a_file", "position").alias("file"))
            .select(*key, "read_m", "file",
                    F.when(F.col("file").isNotNull(), F.lit("ok")).otherwise(F.lit("missing"))
                    .alias("status")))


def missing_dates(requests: DataFrame, cover: DataFrame, mode: str = "skip") -> DataFrame:
    """Status per request: ok (covered), partial (scenes but not covered) or no_scene."""
    if mode not in ("skip", "mark", "strict"):
        raise ValueError(f"unknown mode {mode!r}")
    sel = cover.groupBy(*REQUEST_KEY).agg(F.count(F.lit(1)).alias("scenes"),
                                          F.bool_and("complete").alias("complete"))
    rows = (requests.select(*REQUEST_KEY).join(sel, REQUEST_KEY, "left")
            .select(*REQUEST_KEY,
                    F.when(F.col("complete"), F.lit("ok"))
                    .when(F.col("scenes") > 0, F.lit("partial"))
                    .otherwise(F.lit("no_scene")).alias("status"),
                    F.coalesce(F.col("scenes"), F.lit(0)).cast("int").alias("scenes")))
    if mode == "skip":
        return rows.filter(F.col("status") == "ok")
    if mode == "strict":
        return rows.withColumn(
            "status", F.when(F.col("status") == "ok", F.col("status"))
            .otherwise(F.raise_error(F.concat(F.lit("request without full scene cover: "),
                                              F.col("site_code"), F.lit(" "),
                                              F.col("date").cast("string")))))
    return rows


def fetch_plan(assets_found: DataFrame, scenes: DataFrame, held_files: DataFrame,
               quota: int | None = None) -> DataFrame:
    """Band files to fetch once each, minus those held; ``quota`` limits the offline scenes."""
    need = (assets_found.filter(F.col("status") == "ok")
            .groupBy("scene_id", "file").agg(F.min("date").alias("first_date"))
            .join(scenes.select("scene_id", "title", "status"), "scene_id")
            .withColumn("remote_path", F.concat(F.col("title"), F.lit(".SAFE/"), F.col("file"),
                                                F.lit(".jp2")))
            .withColumn("local_path", F.concat(F.lit("downloads/"), F.col("scene_id"),
                                               F.lit("/"), F.col("file"), F.lit(".jp2")))
            .withColumn("offline", F.col("status") == "OFFLINE"))
    held = held_files.select(F.col("file").alias("remote_path")).distinct()
    need = need.join(held, "remote_path", "left_anti")
    if quota is not None:
        first = (need.filter("offline").groupBy("scene_id")
                 .agg(F.min("first_date").alias("first_date")))
        allowed = first.orderBy("first_date", "scene_id").limit(quota).select("scene_id")
        need = need.filter(~F.col("offline")).unionByName(
            need.filter("offline").join(allowed, "scene_id", "left_semi"))
    return need.select("scene_id", "file", "remote_path", "local_path", "offline")


# Shared inputs of the jobs ------------------------------------------------------------

def sensing_span(catalog: DataFrame, step: int) -> tuple[dt.date | None, dt.date | None]:
    """First and last request date that the catalogue can serve.

    A request looks back from its date, so the first has the day after the first
    sensing, and the last is one step after the last.
    """
    day = F.col("beginposition").cast("date")
    return tuple(catalog.agg(F.date_add(F.min(day), 1), F.date_add(F.max(day), step)).first())


# Tables that a selection reads: of all sites, and of those beside the border of two UTM zones.
TABLES = {name: name for name in ("site_sheet", "scene_catalog", "manifests", "band_blocks")}
BORDER_TABLES = {"site_sheet": "border_sites", "scene_catalog": "border_scenes",
                 "manifests": "border_manifests", "band_blocks": "border_blocks"}


class Selection:
    """Requests, scenes and their selection over the raw tables, built once per job.

    Without dates, the requests span all that the catalogue can serve. Requests
    whose mask file is listed in ``processed`` (column path) are left out before
    any scene or raster is looked at.
    """

    def __init__(self, spark: SparkSession, root: str, date_from=None,
                 date_to=None, step: int = 5, countries=None,
                 cloud_min: float = 0.0, cloud_max: float = 80.0, prefer_clear: bool = False,
                 processed: DataFrame | None = None, tables: dict[str, str] = TABLES):
        self.spark = spark
        self.root = root
        self.tables = tables
        catalog = self.table("scene_catalog")
        if date_from is None or date_to is None:
            first, last = sensing_span(catalog, step)
            date_from, date_to = date_from or first, date_to or last
        # The request and selection tables are read by many later steps of a job and
        # are small next to the rasters, so each is kept once. The catalogue is
        # re-read instead, so every step's filters and columns reach the scan.
        self.sites = site_rows(spark, root, countries, tables["site_sheet"]).persist()
        requests = site_requests(self.sites, date_from, date_to, step)
        if processed is not None:
            requests = skip_processed(requests, processed)
        self.requests = requests.persist()
        self.scenes = scenes_with_rings(catalog)
        self.matched = scene_match(self.requests, self.scenes, cloud_min, cloud_max)
        self.ranked = scene_rank(self.matched, self.scenes, prefer_clear)
        self.cover = scene_cover(self.ranked, self.scenes, self.requests).persist()
        # Selected scenes with their level and the request's box: the input of every crop.
        self.picked = (self.cover.join(self.scenes.select("scene_id", "level"), "scene_id")
                       .join(self.requests.select(*REQUEST_KEY, "xmin", "ymin", "xmax", "ymax"),
                             REQUEST_KEY)
                       .persist())

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, self.tables[name])

    def assets(self, bands, resolution: int = 10) -> DataFrame:
        return asset_lookup(self.cover, self.scenes, manifest_scan(self.table("manifests")), bands, resolution)


def catalog_filter_job(spark: SparkSession, root: str) -> DataFrame:
    scenes = catalog_scan(read_table(spark, root, "scene_catalog"))
    return catalog_filter(scenes, "S2MSI2A", "2019-01-01", "2019-07-01").select(
        "scene_id", "title", "product_type", "sensing_ts", "ingestion_ts", "cloud_pct")


def scene_match_job(spark: SparkSession, root: str) -> DataFrame:
    return Selection(spark, root).matched


def scene_rank_job(spark: SparkSession, root: str) -> DataFrame:
    return Selection(spark, root).ranked


def scene_cover_job(spark: SparkSession, root: str) -> DataFrame:
    return Selection(spark, root).cover


def asset_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    return Selection(spark, root).assets(["B03", "B08", "B11", "SCL"], 10)


def missing_dates_job(spark: SparkSession, root: str) -> DataFrame:
    sel = Selection(spark, root)
    return missing_dates(sel.requests, sel.cover)


def site_coverage_report(status: DataFrame) -> DataFrame:
    """Per site: counts of ok, partial and no_scene requests and the ok share."""
    counts = status.groupBy("site_code").agg(
        F.count(F.when(F.col("status") == "ok", 1)).alias("ok"),
        F.count(F.when(F.col("status") == "partial", 1)).alias("partial"),
        F.count(F.when(F.col("status") == "no_scene", 1)).alias("no_scene"))
    return counts.withColumn(
        "ok_share", F.col("ok") / (F.col("ok") + F.col("partial") + F.col("no_scene")))


def site_coverage_report_job(spark: SparkSession, root: str) -> DataFrame:
    sel = Selection(spark, root)
    return site_coverage_report(missing_dates(sel.requests, sel.cover, mode="mark"))


def fetch_plan_job(spark: SparkSession, root: str) -> DataFrame:
    sel = Selection(spark, root)
    return fetch_plan(sel.assets(["B03", "B08"], 10), sel.scenes,
                      read_table(spark, root, "band_blocks"))
