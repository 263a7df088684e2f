"""Geographic hotspots: dense grid cells joined into connected clusters.

Located requests (coordinates in range, not the 0/0 placeholder) are counted in square
cells. A cell is dense when it holds at least ``min_share`` of all located requests and at
least ``min_count`` of them, so a place is as hot in a small sample as in the full table.
Dense cells that touch, also at a corner, form one cluster. Requests are counted where they
lie; only dense cells, of which there are at most ``1 / min_share`` whatever the data size,
are brought together to be joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OFFSETS = [(dr, dc) for dr in (-1, 0, 1) for dc in (-1, 0, 1) if (dr, dc) != (0, 0)]


def located(requests: DataFrame) -> DataFrame:
    lat, lon = F.col("latitude"), F.col("longitude")
    valid = lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0))
    return requests.where(valid)


def _cells(requests: DataFrame, cell_deg: float) -> DataFrame:
    return located(requests).withColumns(
        {
            "cell_row": F.floor(F.col("latitude") / cell_deg).cast("bigint"),
            "cell_col": F.floor(F.col("longitude") / cell_deg).cast("bigint"),
        }
    )


def cluster_cells(cells: set[tuple[int, int]]) -> dict[tuple[int, int], tuple[int, int]]:
    """The cluster of each (row, column) cell, named by the cluster's smallest cell."""
    clusters: dict[tuple[int, int], tuple[int, int]] = {}
    for first in sorted(cells):
        reached = [] if first in clusters else [first]
        while reached:
            row, column = reached.pop()
            clusters[row, column] = first
            touching = {(row + down, column + right) for down, right in OFFSETS} & cells
            new = [cell for cell in touching if cell not in clusters]
            clusters |= dict.fromkeys(new, first)
            reached += new
    return clusters


def location_hotspots(requests: DataFrame, cell_deg: float = 0.01, min_count: int = 5, min_share: float = 0.002) -> DataFrame:
    """Clusters of dense cells with their size, centre, bounding box and leading complaint type."""
    # One row per cell and type from here on; no request row is shuffled.
    per_type = _cells(requests, cell_deg).groupBy("cell_row", "cell_col", "complaint_type").agg(
        F.count(F.lit(1)).alias("_n"),
        *[f(c).alias(f"{name}_{c}") for c in ("latitude", "longitude") for name, f in (("sum", F.sum), ("min", F.min), ("max", F.max))],
    ).checkpoint()
    cells = per_type.groupBy("cell_row", "cell_col").agg(F.sum("_n").alias("n"))
    total = per_type.agg(F.sum("_n")).first()[0] or 0
    dense = cells.where(F.col("n") >= max(min_count, min_share * total)).collect()
    clusters = cluster_cells({(cell.cell_row, cell.cell_col) for cell in dense})
    labelled = requests.sparkSession.createDataFrame(
        [(row, column, f"{first[0]}_{first[1]}") for (row, column), first in clusters.items()],
        "cell_row bigint, cell_col bigint, cluster_id string")
    members = per_type.join(F.broadcast(labelled), ["cell_row", "cell_col"])
    top_type = members.groupBy("cluster_id", "complaint_type").agg(F.sum("_n").alias("_n")).groupBy("cluster_id").agg(
        F.max_by("complaint_type", F.struct("_n", F.col("complaint_type"))).alias("top_complaint_type")
    )
    n_cells = labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n_cells"))
    stats = members.groupBy("cluster_id").agg(
        F.sum("_n").alias("n_requests"),
        (F.sum("sum_latitude") / F.sum("_n")).alias("center_latitude"),
        (F.sum("sum_longitude") / F.sum("_n")).alias("center_longitude"),
        F.min("min_latitude").alias("min_latitude"),
        F.max("max_latitude").alias("max_latitude"),
        F.min("min_longitude").alias("min_longitude"),
        F.max("max_longitude").alias("max_longitude"),
    )
    return (
        n_cells.join(stats, "cluster_id")
        .join(top_type, "cluster_id")
        .orderBy(F.desc("n_requests"), "cluster_id")
    )
