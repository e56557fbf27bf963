"""Analyses of where crashes happened: follow-up crashes, areas with severe crashes, and dense groups.

Every crash takes its position from its latest report. Places near each other meet through the cells of a grid
on the sphere, so no analysis compares all crashes with each other.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.functions.distributions import binomial_upper_tail
from roadlens.functions.sphere import SphereGrid, distance_km, on_earth
from roadlens.operators import connected_components, join_per_key
from roadlens.plans.crash_feed import current_crashes
from roadlens.session import job_dir
from roadlens.sources import read_table

# --------------------------------------------------------------------------------------------
# Follow-up crashes
# --------------------------------------------------------------------------------------------

HOUR = 3_600_000_000
#: A follow-up crash happens within this many microseconds and kilometres.
FOLLOW_UP_TIME, FOLLOW_UP_KM = 2 * HOUR, 3.0


def _windows(within: int, length: int) -> Column:
    """Windows of ``length`` microseconds in which a crash at ``at`` can be followed up."""
    return F.sequence(F.floor(F.col("at") / length), F.floor((F.col("at") + within) / length))


def earlier_on_segment(crashes: DataFrame, within: int) -> DataFrame:
    """Per crash with earlier ones on its road segment: their number and the first of them.

    A busy segment is divided into days. A crash late in the day also stands in the next day, to be counted there.
    """
    day = 24 * HOUR
    rows = crashes.where("ROAD_SEG_ID IS NOT NULL").select(
        "CRASH_ID", "at", "ROAD_SEG_ID", F.explode(_windows(within, day)).alias("day")
    )
    before = Window.partitionBy("ROAD_SEG_ID", "day").orderBy("at").rangeBetween(-within, -1)
    counted = rows.select(
        "CRASH_ID",
        "at",
        F.count("*").over(before).alias("n_earlier"),
        F.min(F.struct("at", "CRASH_ID")).over(before).alias("first"),
        (F.floor(F.col("at") / day) == F.col("day")).alias("own_day"),
    )
    return counted.where("own_day AND n_earlier > 0").drop("own_day")


def earlier_nearby(crashes: DataFrame, within: int, km: float) -> DataFrame:
    """As ``earlier_on_segment``, for crashes at most ``km`` away that are not on the same segment."""
    grid, length = SphereGrid(4 * km), 2 * within
    placed = crashes.where(on_earth())
    lat, lon = F.col("LATITUDE"), F.col("LONGITUDE")
    later = placed.withColumns({"cell": grid.cell(lat, lon), "window": F.floor(F.col("at") / length)})
    earlier = placed.withColumn("cell", F.explode(grid.cells_within(lat, lon, km))).select(
        "cell",
        F.explode(_windows(within, length)).alias("window"),
        *(F.col(c).alias(f"earlier_{c}") for c in ("CRASH_ID", "at", "LATITUDE", "LONGITUDE", "ROAD_SEG_ID")),
    )
    pairs = later.join(earlier, ["cell", "window"]).where(
        (F.col("earlier_at") < F.col("at"))
        & (F.col("earlier_at") >= F.col("at") - within)
        & ~F.coalesce(F.col("ROAD_SEG_ID") == F.col("earlier_ROAD_SEG_ID"), F.lit(False))
        & (distance_km(lat, lon, F.col("earlier_LATITUDE"), F.col("earlier_LONGITUDE")) <= km)
    )
    first = F.struct(F.col("earlier_at").alias("at"), F.col("earlier_CRASH_ID").alias("CRASH_ID"))
    return pairs.groupBy("CRASH_ID", "at").agg(F.count("*").alias("n_earlier"), F.min(first).alias("first"))


def follow_up_crashes(
    crashes: DataFrame, roads: DataFrame, within: int = FOLLOW_UP_TIME, km: float = FOLLOW_UP_KM
) -> DataFrame:
    """Crashes soon after and close to earlier ones, with the number of those and the first of them."""
    segments = roads.select("CRASH_ID", "ROAD_SEG_ID").distinct()
    placed = current_crashes(crashes).select(
        "CRASH_ID", F.unix_micros("CRASH_DATE").alias("at"), "LATITUDE", "LONGITUDE"
    ).join(segments, "CRASH_ID", "left")
    path = f"{job_dir(crashes.sparkSession, 'follow_up_crashes')}/crashes"
    placed.write.parquet(path)  # read three times
    placed = crashes.sparkSession.read.parquet(path)
    found = earlier_on_segment(placed, within).unionByName(earlier_nearby(placed, within, km))
    found = found.groupBy("CRASH_ID", "at").agg(F.sum("n_earlier").alias("n_earlier"), F.min("first").alias("first"))
    return found.select(
        "CRASH_ID",
        "n_earlier",
        F.col("first.CRASH_ID").alias("primary_id"),
        ((F.col("at") - F.col("first.at")) / 60e6).alias("minutes_after"),
    )


def secondary_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes within two hours after and close to an earlier crash that may have caused them."""
    return follow_up_crashes(read_table(spark, data_dir, "crashes"), read_table(spark, data_dir, "crash_roads"))


# --------------------------------------------------------------------------------------------
# Areas with more severe crashes than chance explains
# --------------------------------------------------------------------------------------------

SEVERE = ("KILLED", "SUSPECTED SERIOUS INJURY")
#: Share of false finds that is accepted among the areas found.
FALSE_FINDS = 0.05


def hot_cells(crashes: DataFrame, false_finds: float = FALSE_FINDS) -> DataFrame:
    """Tenth-degree cells, each judged with its eight neighbours by its number of severe crashes.

    The Benjamini-Hochberg rule sets the limit for ``p_value``. Only cells up to ``false_finds`` can meet it, so
    only those are ranked; the earth has at most 6.5 million cells.
    """
    severe = F.coalesce(F.col("CRASH_SEV_ID").isin(*SEVERE), F.lit(False)).cast("long")
    cells = current_crashes(crashes).where(on_earth()).groupBy(
        F.floor(F.col("LATITUDE") * 10).cast("int").alias("lat_cell"),
        F.floor(F.col("LONGITUDE") * 10).cast("int").alias("lon_cell"),
    ).agg(F.count("*").alias("n"), F.sum(severe).alias("severe"))
    around = F.array(*(F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)))
    spread = cells.withColumn("to", F.explode(around)).groupBy(
        (F.col("lat_cell") + F.col("to.i")).alias("lat_cell"), (F.col("lon_cell") + F.col("to.j")).alias("lon_cell")
    ).agg(
        F.sum("n").alias("n_crashes"),
        F.sum("severe").alias("n_severe"),
        F.max((F.col("to.i") == 0) & (F.col("to.j") == 0)).alias("has_crashes"),
    )
    total = cells.agg((F.sum("severe") / F.sum("n")).alias("share"), F.count("*").alias("n_cells"))
    p_value = binomial_upper_tail(F.col("n_severe"), F.col("n_crashes"), F.col("share"))
    path = f"{job_dir(crashes.sparkSession, 'hot_cells')}/cells"
    spread.where("has_crashes").crossJoin(F.broadcast(total)).withColumn("p_value", p_value).write.parquet(path)
    tested = crashes.sparkSession.read.parquet(path)

    small = tested.where(F.col("p_value") <= false_finds).groupBy("p_value", "n_cells").agg(F.count("*").alias("n"))
    not_greater = F.sum("n").over(Window.orderBy("p_value").rowsBetween(Window.unboundedPreceding, 0))
    limit = small.select("p_value", (false_finds * not_greater / F.col("n_cells")).alias("allowed"))
    limit = limit.where("p_value <= allowed").agg(F.max("p_value").alias("limit"))
    is_hot = F.coalesce(F.col("p_value") <= F.col("limit"), F.lit(False))
    return tested.crossJoin(F.broadcast(limit)).select(
        "lat_cell", "lon_cell", "n_crashes", "n_severe", "p_value", is_hot.alias("is_hot")
    )


def severity_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas where crashes are severe more often than chance explains."""
    return hot_cells(read_table(spark, data_dir, "crashes"))


# --------------------------------------------------------------------------------------------
# Dense groups of positions
# --------------------------------------------------------------------------------------------

#: Crashes that must lie near a position, its own included, for it to be dense.
LEAST_NEAR = 5


def position_clusters(positions: DataFrame, near_km: float, least_near: int = LEAST_NEAR) -> DataFrame:
    """Clusters of dense ``positions`` (CRASH_ID, LATITUDE, LONGITUDE), of any shape: (CRASH_ID, cluster_id, is_core).

    Density-based clustering over grid cells so small that all positions in one are near each other. A cell of
    ``least_near`` positions therefore needs no comparison to be dense, however many it holds, and only positions
    in emptier cells are compared with those around them. Cells are then linked where they hold cores near each
    other, and chains of links are followed. ``positions`` are read twice, so they should come from a stored table.
    """
    spark = positions.sparkSession
    work = job_dir(spark, "position_clusters")
    grid = SphereGrid(0.99 * near_km / math.sqrt(2))
    # Positions in emptier cells meet the others in wide cells, as each then goes to about 4 cells instead of 15.
    wide = SphereGrid(2 * near_km)
    lat, lon = F.col("LATITUDE"), F.col("LONGITUDE")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    def near(rows: DataFrame, others: DataFrame, meeting: SphereGrid, met: Column = F.lit(True)) -> DataFrame:
        """Pairs of ``rows`` and ``others`` near each other, with their distance; they meet in cells of ``meeting``."""
        others = others.select(
            meeting.cell(lat, lon).alias("met"),
            *(F.col(c).alias(f"other_{c}") for c in ("cell", "CRASH_ID", "LATITUDE", "LONGITUDE")),
        )
        reached = rows.withColumn("met", F.explode(meeting.cells_within(lat, lon, near_km))).where(met)
        away = distance_km(lat, lon, F.col("other_LATITUDE"), F.col("other_LONGITUDE"))
        return reached.join(others, "met").withColumn("km", away).where(F.col("km") <= near_km)

    placed = positions.withColumn("cell", grid.cell(lat, lon))
    sizes = placed.groupBy("cell").agg((F.count("*") >= least_near).alias("is_full"))
    placed = written(join_per_key(placed, sizes, "cell"), "sized")
    counts = near(placed.where("NOT is_full"), placed, wide).groupBy("CRASH_ID").agg(F.count("*").alias("n_near"))
    is_core = F.coalesce(F.col("n_near") >= least_near, "is_full")
    judged = written(placed.join(counts, "CRASH_ID", "left").withColumn("is_core", is_core), "judged")
    cores = written(judged.where("is_core"), "cores")

    links = near(cores, cores, grid, F.col("met") > F.col("cell")).select("cell", F.col("other_cell").alias("via"))
    every = cores.select("cell", F.col("cell").alias("via"))
    # A link is known by its greater cell, which also links to itself.
    groups = connected_components(links.unionByName(every).distinct(), "cell", "via")
    least = cores.groupBy("cell").agg(F.min("CRASH_ID").alias("least")).join(groups, "cell")
    clusters = least.groupBy("component").agg(F.min("least").alias("cluster_id"))
    cell_clusters = written(least.select("cell", "component").join(clusters, "component").select("cell", "cluster_id"), "cells")

    nearest = F.min(F.struct("km", "other_CRASH_ID", "other_cell")).alias("nearest")
    # A position with only itself near is near no core.
    borders = near(judged.where("NOT is_core AND n_near > 1"), cores, wide).groupBy("CRASH_ID").agg(nearest)
    members = cores.select("CRASH_ID", "cell", "is_core").unionByName(
        borders.select("CRASH_ID", F.col("nearest.other_cell").alias("cell"), F.lit(False).alias("is_core"))
    )
    return members.join(cell_clusters, "cell").select("CRASH_ID", "cluster_id", "is_core")


def crash_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense groups of crash positions; what counts as near shrinks as crashes grow in number."""
    crashes = read_table(spark, data_dir, "crashes").select("CRASH_ID", "RPT_RECEIVED_TS", "LATITUDE", "LONGITUDE")
    path = f"{job_dir(spark, 'crash_clusters')}/positions"
    current_crashes(crashes).where(on_earth()).select("CRASH_ID", "LATITUDE", "LONGITUDE").write.parquet(path)
    positions = spark.read.parquet(path)
    return position_clusters(positions, 1000 / math.sqrt(max(1, positions.count())))


# DuckDB SQL of the same results -----------------------------------------------------------------

_CURRENT_SQL = """
WITH cur AS (SELECT CRASH_ID, r.CRASH_DATE AS t, r.CRASH_SEV_ID AS s,
                    CASE WHEN isfinite(r.LATITUDE) AND r.LATITUDE BETWEEN -90 AND 90 AND isfinite(r.LONGITUDE)
                              AND r.LONGITUDE BETWEEN -180 AND 180 THEN r.LATITUDE END AS lat, r.LONGITUDE AS lon
             FROM (SELECT CRASH_ID, arg_max(crashes, RPT_RECEIVED_TS) AS r FROM crashes GROUP BY 1))
"""

SECONDARY_CRASHES_SQL = _CURRENT_SQL + """,
c AS (SELECT cur.*, ROAD_SEG_ID AS seg FROM cur LEFT JOIN (SELECT DISTINCT CRASH_ID, ROAD_SEG_ID FROM crash_roads) USING (CRASH_ID))
SELECT b.CRASH_ID, COUNT(*) AS n_earlier, arg_min(a.CRASH_ID, (a.t, a.CRASH_ID)) AS primary_id,
       (epoch_us(any_value(b.t)) - epoch_us(min(a.t))) / 60e6 AS minutes_after
FROM c a JOIN c b ON a.t < b.t AND a.t >= b.t - INTERVAL 2 HOUR
WHERE coalesce(a.seg = b.seg, false)
   OR coalesce(2 * 6371 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2)) <= 3, false)
GROUP BY 1
"""

SEVERITY_HOT_SPOTS_SQL = _CURRENT_SQL + """,
c AS (SELECT CAST(floor(lat * 10) AS INTEGER) AS i, CAST(floor(lon * 10) AS INTEGER) AS j, COUNT(*) AS n,
             COUNT(*) FILTER (WHERE s IN ('KILLED', 'SUSPECTED SERIOUS INJURY')) AS k
      FROM cur WHERE lat IS NOT NULL GROUP BY 1, 2),
a AS (SELECT c.i, c.j, CAST(SUM(d.n) AS BIGINT) AS n, CAST(SUM(d.k) AS BIGINT) AS k, (SELECT SUM(k) / SUM(n) FROM c) AS q
      FROM c JOIN c d ON abs(c.i - d.i) <= 1 AND abs(c.j - d.j) <= 1 GROUP BY 1, 2),
p AS (SELECT i, j, n, k, CASE WHEN k = 0 OR q >= 1 THEN 1 ELSE
        (SELECT least(1, SUM(exp(lgamma(n + 1) - lgamma(x + 1) - lgamma(n - x + 1) + x * ln(q) + (n - x) * ln(1 - q))))
         FROM range(k, n + 1) t(x)) END AS p FROM a),
r AS (SELECT *, COUNT(*) OVER (ORDER BY p) AS r, COUNT(*) OVER () AS m FROM p)
SELECT i AS lat_cell, j AS lon_cell, n AS n_crashes, k AS n_severe, p AS p_value,
       coalesce(p <= (SELECT MAX(p) FROM r WHERE p <= 0.05 * r / m), false) AS is_hot FROM r
"""
