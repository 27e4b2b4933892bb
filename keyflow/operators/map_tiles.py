"""Visits per web map tile, for heat maps.

A tile at one zoom level covers four tiles of the next, so coordinates are placed once, on the
finest level, and halved from there. Visits are first combined per user and finest tile.
A user's tiles are then put in the order that follows each tile through its quarters, in which
the tiles within any larger one are neighbours: the first of them counts the user there.
So users are counted without a row for every user, tile and zoom level in memory.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MOST_ZOOM = 14
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def coordinate(text: str) -> Column:
    """A coordinate's text as a number; NULL unless it is a decimal number, spaces around it aside."""
    trimmed = F.trim(F.col(text))
    return F.when(trimmed.rlike(_DECIMAL), trimmed.cast("double"))


def _spread_bits(number: Column) -> Column:
    """A whole number with a zero before each of its bits: its binary digits read in base 4."""
    return F.conv(F.bin(number), 4, 10).cast("bigint")


def visit_tiles(locations: DataFrame, *, most_zoom: int = MOST_ZOOM) -> DataFrame:
    """``zoom, x, y, visits, users``: visits and distinct keys of every tile that has a visit.

    ``locations`` holds ``key, lat, lng``. Rows without usable coordinates, or beyond
    the map's edge at 85 degrees north and south, are left out.
    """
    placed = locations.select("key", coordinate("lat").alias("lat"), coordinate("lng").alias("lng"))
    placed = placed.where(F.col("lat").between(-85, 85) & (F.col("lng") >= -180) & (F.col("lng") < 180))
    side, angle = float(1 << most_zoom), F.radians("lat")
    east = F.floor(side * (F.col("lng") + 180) / 360)
    south = F.floor(side * (1 - F.log(F.tan(angle) + 1 / F.cos(angle)) / math.pi) / 2)
    finest = placed.groupBy("key", east.cast("int").alias("x"), south.cast("int").alias("y")).agg(F.count("*").alias("visits"))
    path = Window.partitionBy("key").orderBy(_spread_bits(F.col("x")) + 2 * _spread_bits(F.col("y")))
    changed = F.col("x").bitwiseXOR(F.lag("x").over(path)).bitwiseOR(F.col("y").bitwiseXOR(F.lag("y").over(path)))
    # From this zoom level on, the tile is another one than the user's tile before it.
    new_from = F.coalesce(most_zoom + 1 - F.length(F.bin(changed)), F.lit(0))
    every = finest.withColumn("new_from", new_from).withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(most_zoom))))
    halved = [F.call_function("shiftright", F.col(c), F.lit(most_zoom) - F.col("zoom")).alias(c) for c in ("x", "y")]
    tiles = every.select("zoom", *halved, "visits", (F.col("zoom") >= F.col("new_from")).cast("int").alias("new"))
    return tiles.groupBy("zoom", "x", "y").agg(F.sum("visits").alias("visits"), F.sum("new").alias("users"))
