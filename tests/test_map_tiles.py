"""Web map tiles against a plain count."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import brute_force as bf
from keyflow.operators.map_tiles import visit_tiles
from keyflow.plans import user_queries as uq

DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def plain_tiles(visits: list[tuple]) -> dict[tuple, tuple]:
    seen = defaultdict(list)
    for key, *coordinates in visits:
        trimmed = [(c or "").strip(" ") for c in coordinates]
        if not all(DECIMAL.fullmatch(c) for c in trimmed):
            continue
        lat, lng = map(float, trimmed)
        if -85 <= lat <= 85 and -180 <= lng < 180:
            a = math.radians(lat)
            for zoom in range(15):
                x = math.floor(2**zoom * (lng + 180) / 360)
                y = math.floor(2**zoom * (1 - math.log(math.tan(a) + 1 / math.cos(a)) / math.pi) / 2)
                seen[zoom, x, y].append(key)
    return {tile: (len(keys), len(set(keys))) for tile, keys in seen.items()}


def test_every_visit_is_on_one_tile_a_zoom(spark, sf001):
    fields = [(r["new_key"], r["fields"]["lat"], r["fields"]["lng"]) for r in bf.good(bf.locations(sf001))]
    found = {(r.zoom, r.x, r.y): (r.visits, r.users) for r in uq.visit_map_tiles(spark, sf001).collect()}
    assert found == plain_tiles(fields) and len(found) > 1000


def test_odd_coordinates(spark):
    rows = [("a", lat, lng) for lat in ("0", "85", "-85.0", "85.1", " 1e1 ", "+.5", "1.", ".", "", "NaN", "1d", "\t1", None)
            for lng in ("-180", "180", "179.999", "1", "Infinity", None)]
    found = visit_tiles(spark.createDataFrame(rows, "key string, lat string, lng string")).collect()
    assert {(r.zoom, r.x, r.y): (r.visits, r.users) for r in found} == plain_tiles(rows)
    assert visit_tiles(spark.createDataFrame([], "key string, lat string, lng string")).collect() == []


def test_no_row_per_user_and_zoom_is_aggregated(spark):
    plan = visit_tiles(spark.createDataFrame([("a", "1", "1")], "key string, lat string, lng string"))
    groups = re.findall(r"Aggregate \[(.*?)\]", plan._jdf.queryExecution().optimizedPlan().toString())
    assert groups and not any("key#" in g and "zoom#" in g for g in groups)
