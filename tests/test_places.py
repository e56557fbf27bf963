"""Places against plain comparisons of all pairs; positions are made up for the test."""

import math
import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlens.functions.distributions import binomial_upper
from roadlens.functions.sphere import SphereGrid, distance_km
from roadlens.plans import late_reports, places
from roadlens.schemas import CRASHES
from tests.compare import assert_same

CASES = [
    (late_reports.expected_final_crash_counts, late_reports.EXPECTED_FINAL_CRASH_COUNTS_SQL),
    (places.secondary_crashes, places.SECONDARY_CRASHES_SQL),
    (places.severity_hot_spots, places.SEVERITY_HOT_SPOTS_SQL),
]


@pytest.mark.parametrize(("job", "sql"), CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale, sf001, odd_dir):
    data_dir = sf001 if scale == "sf0.01" else odd_dir
    assert_same(job(spark, data_dir), data_dir, sql)


def km(a, b):
    (lat, lon), (other_lat, other_lon) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((other_lat - lat) / 2) ** 2 + math.cos(lat) * math.cos(other_lat) * math.sin((other_lon - lon) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def odd_positions(draw, count):
    """Positions around both poles, the date line and a city."""
    centres = [(90, 0), (-89.9, 10), (0, 180), (10, -180), (30.2, -97.7), (-0.1, 0.1)]
    for _ in range(count):
        lat, lon = draw.choice(centres)
        lat = max(-90, min(90, lat + draw.gauss(0, 0.5)))
        yield lat, (lon + draw.gauss(0, 0.5 / max(0.01, math.cos(math.radians(lat)))) + 180) % 360 - 180


@pytest.mark.parametrize("side", [5.0, 40.0, 3000.0])
def test_grid_reaches_every_place_within_a_distance(spark, side):
    points = list(enumerate(odd_positions(random.Random(2), 250)))
    rows = spark.createDataFrame([(i, float(lat), float(lon)) for i, (lat, lon) in points], "i int, lat double, lon double")
    grid = SphereGrid(side)
    found = rows.withColumn("cell", F.explode(grid.cells_within(F.col("lat"), F.col("lon"), 20.0)))
    others = rows.select(F.col("i").alias("j"), F.col("lat").alias("y"), F.col("lon").alias("x"), grid.cell(F.col("lat"), F.col("lon")).alias("cell"))
    pairs = found.join(others, "cell").where(distance_km(F.col("lat"), F.col("lon"), F.col("y"), F.col("x")) <= 20)
    got = sorted((r.i, r.j) for r in pairs.select("i", "j").collect())
    assert got == [(i, j) for i, a in points for j, b in points if km(a, b) <= 20]


def test_clusters_are_those_of_comparing_all_pairs(spark):
    draw = random.Random(5)
    positions = list(odd_positions(draw, 500)) + [(30.0, -97.0)] * 30
    ids = draw.sample(range(10_000), len(positions))
    points = dict(zip(ids, positions))
    near = {i: [j for j in points if km(points[i], points[j]) <= 8] for i in points}
    cores = {i for i in points if len(near[i]) >= 5}
    cluster = {}
    for start in sorted(cores):
        reached = [start] if start not in cluster else []
        while reached:
            i = reached.pop()
            if i not in cluster:
                cluster[i] = start
                reached += [j for j in near[i] if j in cores]
    expected = {i: (c, True) for i, c in cluster.items()}
    for i in points.keys() - cores:
        around = [(km(points[i], points[j]), j) for j in near[i] if j in cores]
        if around:
            expected[i] = (cluster[min(around)[1]], False)
    rows = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in points.items()], "CRASH_ID long, LATITUDE double, LONGITUDE double")
    found = places.position_clusters(rows, 8.0).collect()
    assert {r.CRASH_ID: (r.cluster_id, r.is_core) for r in found} == expected and len(found) == len(expected)
    assert len(set(cluster.values())) >= 3 and not all(core for _, core in expected.values())


def test_cluster_job_on_odd_rows(spark, odd_dir):
    found = places.crash_clusters(spark, odd_dir)
    assert found.dtypes == [("CRASH_ID", "bigint"), ("cluster_id", "bigint"), ("is_core", "boolean")]
    assert found.count() == found.select("CRASH_ID").distinct().count() > 0


def test_clusters_go_by_the_latest_position_on_earth(spark, scratch_dir):
    # Made-up deliveries: crash 1 comes twice, crash 6 moves away from the others, crash 8 loses its position.
    places_of = [(1, 1, 30.0), (1, 1, 30.0), *((i, 1, 29.0) for i in (2, 3, 4, 5)), (6, 1, 29.0), (6, 2, -60.0),
                 (7, 1, 33.0), (8, 1, 29.0), (8, 2, None), (9, 1, math.nan)]
    rows = [{"CRASH_ID": i, "RPT_RECEIVED_TS": datetime(2020, 1, day), "LATITUDE": lat, "LONGITUDE": -97.0}
            for i, day, lat in places_of]
    crashes = spark.createDataFrame(rows, CRASHES)
    crashes.write.parquet(f"{scratch_dir}/some/crashes.parquet")
    found = places.crash_clusters(spark, f"{scratch_dir}/some").collect()
    assert sorted(map(tuple, found)) == [*((i, 1, True) for i in (1, 2, 3, 4, 5)), (7, 1, False)]
    crashes.limit(0).write.parquet(f"{scratch_dir}/none/crashes.parquet")
    assert places.crash_clusters(spark, f"{scratch_dir}/none").count() == 0


def test_binomial_tail():
    for n, p in [(1, 0.5), (7, 0.01), (200, 0.03), (5000, 0.4)]:
        mass = [math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log(1 - p)) for k in range(n + 1)]
        expected = np.cumsum(mass[::-1])[::-1]
        found = binomial_upper(np.arange(n + 1), np.full(n + 1, n), np.full(n + 1, p))
        assert np.allclose(found, expected, rtol=1e-9, atol=1e-300)
    assert binomial_upper(np.array([0, 3, 3]), np.array([3, 3, 3]), np.array([0.0, 0.0, 1.0])).tolist() == [1, 0, 1]


def test_months_without_later_reports_grow_by_nothing(spark):
    at = lambda month, day: datetime(2020, month, day)
    rows = [(1, at(10, 5), at(10, 6)), (2, at(10, 7), at(11, 2)), (3, at(12, 1), at(12, 2)), (4, at(12, 1), datetime(2021, 1, 5))]
    crashes = spark.createDataFrame(rows, "CRASH_ID long, CRASH_DATE timestamp, RPT_RECEIVED_TS timestamp")
    found = late_reports.expected_final_counts(crashes).orderBy("crash_month").collect()
    assert [tuple(r) for r in found] == [("2020-10", 2, 2.0, 2), ("2020-12", 1, 2.0, 2)]
    assert late_reports.expected_final_counts(crashes.limit(0)).count() == 0
