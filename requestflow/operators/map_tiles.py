"""Map tiles that adapt to how many requests lie where: small where they are dense, large elsewhere."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_REQUESTS = 100
MAX_ZOOM = 20


def grid_line(value: str, span: int, cells: int) -> Column:
    """The cell, out of ``cells``, that holds a coordinate between -span/2 and span/2.

    Grid lines are exact numbers, so comparing with them corrects a quotient that was
    rounded over a line. The last cell includes its far edge.
    """
    near = F.floor((F.col(value) + span / 2) * cells / span)
    line = lambda i: i * span / cells - span / 2
    exact = near - (F.col(value) < line(near)).cast("int") + (F.col(value) >= line(near + 1)).cast("int")
    return F.least(exact, F.lit(cells - 1)).cast("bigint")


def map_tiles(requests: DataFrame, max_requests: int = MAX_REQUESTS, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """``zoom, tile_x, tile_y, n_requests``: tiles that cover every located request once.

    The one tile of zoom 0 is split into four, and so on, until a tile holds at most
    ``max_requests`` requests or has ``max_zoom``. Requests without valid coordinates are left
    out. Requests are counted per smallest cell first, so a crowded spot is one row; each
    cell then counts towards its tile at every zoom, and a tile stands if its parent was too full and it is not.
    """
    cells = 1 << max_zoom
    located = requests.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    counted = located.groupBy(grid_line("longitude", 360, cells).alias("x"), grid_line("latitude", 180, cells).alias("y")).agg(F.count(F.lit(1)).alias("n"))
    tiles = counted.select("*", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))).alias("zoom")).groupBy(
        "zoom", F.expr(f"shiftright(x, {max_zoom} - zoom)").alias("tile_x"), F.expr(f"shiftright(y, {max_zoom} - zoom)").alias("tile_y")
    ).agg(F.sum("n").alias("n_requests"))
    siblings = Window.partitionBy("zoom", F.shiftright("tile_x", 1), F.shiftright("tile_y", 1))
    in_parent = tiles.withColumn("in_parent", F.sum("n_requests").over(siblings))
    split = (F.col("zoom") == 0) | (F.col("in_parent") > max_requests)
    return in_parent.where(split & ((F.col("n_requests") <= max_requests) | (F.col("zoom") == max_zoom))).drop("in_parent")
