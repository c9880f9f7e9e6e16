"""Neighbour search over coordinates without all-pairs joins.

Points are hashed into grid cells; candidate pairs come only from the same
or adjacent cells, so a join emits pairs between nearby points, never the
full cross product of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.graph import connected_components
from skyledger.session import use_shared_checkpoint_dir

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance on a sphere of ``radius`` km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * radius * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _neighbour_cells(cell_deg: float) -> tuple[Column, Column]:
    """(lat cell, lon cell) of each point and the 3x3 block around it, as arrays."""
    n_lon = round(360 / cell_deg)
    lat_c = F.floor((F.col("lat") + 90) / cell_deg)
    lon_c = F.floor((F.col("lon") + 180) / cell_deg)
    offsets = F.array(F.lit(-1), F.lit(0), F.lit(1))
    lat_cells = F.transform(offsets, lambda d: lat_c + d)
    lon_cells = F.transform(offsets, lambda d: F.pmod(lon_c + d, F.lit(n_lon)))
    return lat_cells, lon_cells


def nearest_neighbour(points: DataFrame, id_col: str,
                      levels: tuple[float, ...] = (0.5, 2.0, 7.5, 30.0, 120.0)) -> DataFrame:
    """Nearest other point to each point by great-circle distance.

    Each level searches the 3x3 block of cells of size ``cell`` degrees
    around a point.  A point is settled when its best candidate is closer
    than the nearest edge of that block (so nothing outside can be closer);
    unsettled points move to the next, coarser level.  The last level's
    3x3 block spans the whole sphere and settles every remaining point; only
    points far from all others (a handful, not the bulk) reach it.  Cell sizes
    must divide 360, so that blocks close over the date line.  Ties go
    to the smaller id; a point alone gets NULLs.
    """
    use_shared_checkpoint_dir(points.sparkSession)
    pts = points.select(F.col(id_col).alias("_id"), "lat", "lon").dropna().checkpoint()
    settled = None
    pending = pts
    for i, cell in enumerate(levels):
        last = i == len(levels) - 1
        lat_cells, lon_cells = _neighbour_cells(cell)
        probe = pending.select("_id", "lat", "lon",
                               F.explode(lat_cells).alias("_la"), lon_cells.alias("_los"))
        probe = probe.select("_id", "lat", "lon", "_la", F.explode("_los").alias("_lo"))
        home = pts.select(F.col("_id").alias("_nid"), F.col("lat").alias("_nlat"),
                          F.col("lon").alias("_nlon"),
                          F.floor((F.col("lat") + 90) / cell).alias("_la"),
                          F.pmod(F.floor((F.col("lon") + 180) / cell), F.lit(round(360 / cell))).alias("_lo"))
        cand = (probe.join(home, ["_la", "_lo"]).where(F.col("_nid") != F.col("_id"))
                .withColumn("_km", haversine_km(F.col("lat"), F.col("lon"),
                                                F.col("_nlat"), F.col("_nlon"))))
        best = cand.groupBy("_id", "lat", "lon").agg(
            F.min(F.struct("_km", "_nid")).alias("_b")).checkpoint()
        # distance from the point to the edge of its 3x3 block
        lat_lo = (F.floor((F.col("lat") + 90) / cell) - 1) * cell - 90
        lat_hi = (F.floor((F.col("lat") + 90) / cell) + 2) * cell - 90
        lon_lo = (F.floor((F.col("lon") + 180) / cell) - 1) * cell - 180
        lon_hi = (F.floor((F.col("lon") + 180) / cell) + 2) * cell - 180
        dlat = F.least(F.col("lat") - lat_lo, lat_hi - F.col("lat"))
        dlon = F.least(F.col("lon") - lon_lo, lon_hi - F.col("lon"))
        edge_km = F.least(
            F.radians(dlat) * EARTH_RADIUS_KM,
            F.asin(F.least(F.lit(1.0), F.sin(F.radians(F.least(dlon, F.lit(90.0))))
                           * F.cos(F.radians(F.col("lat"))))) * EARTH_RADIUS_KM,
        )
        near_pole = (lat_lo <= -90) | (lat_hi >= 90) | (F.lit(3 * cell) >= 180)
        settle = F.lit(True) if last else (F.col("_b._km") < edge_km) & ~near_pole
        ok = best.where(settle).select(
            "_id", F.col("_b._nid").alias("neighbor_id"), F.col("_b._km").alias("km"))
        settled = ok if settled is None else settled.unionByName(ok)
        pending = pending.join(ok.select("_id"), "_id", "left_anti")
    found = settled
    return (points.select(F.col(id_col).alias("_id")).distinct()
            .join(found, "_id", "left").withColumnRenamed("_id", id_col))


def nearby_groups(points: DataFrame, tol: float) -> DataFrame:
    """Group distinct (lat, lon) points whose coordinates chain within ``tol``.

    Returns ``lat, lon, root_lat, root_lon``: the smallest (lat, lon) of the
    point's group.  Candidate links come from the 3x3 block of cells of size
    ``tol``; the link test is exact (|dlat| <= tol and |dlon| <= tol).
    """
    pts = points.select("lat", "lon").dropna().distinct()
    cells = pts.withColumn("_la", F.floor(F.col("lat") / tol)).withColumn("_lo", F.floor(F.col("lon") / tol))
    offsets = F.array(F.lit(-1), F.lit(0), F.lit(1))
    probe = (cells.select("lat", "lon", F.explode(F.transform(offsets, lambda d: F.col("_la") + d)).alias("_pla"),
                          F.transform(offsets, lambda d: F.col("_lo") + d).alias("_plos"))
             .select("lat", "lon", "_pla", F.explode("_plos").alias("_plo")))
    other = cells.select(F.col("lat").alias("lat2"), F.col("lon").alias("lon2"),
                         F.col("_la").alias("_pla"), F.col("_lo").alias("_plo"))
    edges = (probe.join(other, ["_pla", "_plo"])
             .where((F.abs(F.col("lat") - F.col("lat2")) <= tol)
                    & (F.abs(F.col("lon") - F.col("lon2")) <= tol)
                    & ((F.col("lat") < F.col("lat2"))
                       | ((F.col("lat") == F.col("lat2")) & (F.col("lon") < F.col("lon2")))))
             .select(F.struct("lat", "lon").alias("src"), F.struct(F.col("lat2").alias("lat"), F.col("lon2").alias("lon")).alias("dst")))
    nodes = pts.select("lat", "lon", F.struct("lat", "lon").alias("node"))
    root = F.coalesce("label", "node")
    return (nodes.join(connected_components(edges), "node", "left")
            .select("lat", "lon", root["lat"].alias("root_lat"), root["lon"].alias("root_lon")))
