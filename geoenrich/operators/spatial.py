"""Nearest-postcode search as a distributed grid join.

Spark has no spatial join, and a distance condition alone plans as a nested loop.  The
search here gives the join an equality key instead:

1. The Earth is cut into grid cells at least one search radius across (``Grid``), so every
   position within the radius of a point lies in the point's cell or next to it, also across
   the 180th meridian and near the poles.
2. Each position is copied into the (at most nine) cells around it and gathered per cell, giving
   one row per cell with the array of candidates that can be within reach of a point there.
3. Points are equi-joined on their own cell: one row in, one row out.  The candidate array
   is scored with built-in higher-order functions (haversine distance, radius filter,
   minimum by ``(distance, postcode)``), so no Python runs and no per-point regrouping
   shuffle is needed.

The gazetteer is a fixed-size reference list.  When its cell table is within
``broadcast_limit`` candidate entries (checked with a count before planning) the cell
table is broadcast and the points are never shuffled; beyond it the join is a
sort-merge join on the cell key, where adaptive execution splits crowded cells.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geoenrich.functions.geo import Grid, haversine_m
from geoenrich.functions.values import is_present
from geoenrich.session import checkpoint_root

#: Default search radius in metres.
DEFAULT_RADIUS_M = 100.0

#: Most candidate entries (nine per gazetteer position) a broadcast cell table may hold.
DEFAULT_BROADCAST_LIMIT = 2_000_000

#: A point is hot from one in so many rows on.
HOT_SHARE = 1000

#: Attributes carried for every candidate postcode.
CANDIDATE_FIELDS = ["postcode", "admin_district", "region", "latitude", "longitude"]

#: Output columns of a nearest-postcode match.
MATCH_COLUMNS = CANDIDATE_FIELDS + ["distance_m"]


@dataclass(frozen=True)
class CellIndex:
    """The gazetteer binned into grid cells, ready to be joined to points."""

    cells: DataFrame
    grid: Grid
    broadcast: bool
    radius_m: float


def usable_gazetteer(gazetteer: DataFrame) -> DataFrame:
    """Gazetteer rows with a position on Earth; rows without one match no point."""
    return gazetteer.filter(is_present(F.col("latitude")) & is_present(F.col("longitude")) & (F.abs("latitude") <= 90))


def neighbourhood_cells(sites: DataFrame, grid: Grid) -> DataFrame:
    """One row per grid cell with ``_candidates``: every site in or next to that cell.

    ``sites`` needs ``latitude`` and ``longitude``; all its columns travel in the candidate
    structs.  A cell's list is bounded by the reference list's density, not by the data.
    """
    steps = (-1, 0, 1)
    # Each explode makes its cells a column of their own, in compiled code.  As one nested expression
    # the number of cells in a band would be worked out again, interpreted, for every cell.
    banded = sites.select(F.struct(*[F.col(c) for c in sites.columns]).alias("site"),
                          F.explode(F.array(*[grid.band(F.col("latitude")) + step for step in steps])).alias("_cy"))
    own = F.struct(grid.cell(F.col("site.longitude"), F.col("_cy")).alias("cell"), grid.cells_in(F.col("_cy")).alias("cells"))
    placed = banded.select("site", "_cy", F.explode(F.array(own)).alias("_own"))
    around = F.array_distinct(F.array(*[F.pmod(F.col("_own.cell") + step, F.col("_own.cells")) for step in steps]))
    spread = placed.select("site", "_cy", F.explode(around).alias("_cx"))
    return spread.groupBy("_cy", "_cx").agg(F.collect_list("site").alias("_candidates"))


def build_index(gazetteer: DataFrame, radius_m: float = DEFAULT_RADIUS_M,
                per_position: int | None = 1, fields: list[str] | None = None,
                broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> CellIndex:
    """Bin the gazetteer for radius searches.

    ``per_position`` keeps that many postcodes per exact position, smallest first (ties in
    distance go to the smaller postcode, so for the k nearest no more can ever win); None
    keeps all.  ``fields`` limits the carried attributes (``latitude``/``longitude`` are
    always kept).
    """
    grid, n_usable = Grid(radius_m), usable_gazetteer(gazetteer).count()
    fields = list(fields or CANDIDATE_FIELDS)
    for pos in ("latitude", "longitude"):
        if pos not in fields:
            fields.append(pos)
    sites = usable_gazetteer(gazetteer).select(*fields)
    if per_position == 1 and "postcode" in fields:
        payload = [c for c in fields if c not in ("latitude", "longitude")]
        first = F.min(F.struct(*[F.col(c) for c in payload])).alias("_first")
        sites = (sites.groupBy("latitude", "longitude").agg(first)
                 .select(*[F.col(f"_first.{c}").alias(c) for c in payload], "latitude", "longitude"))
    elif per_position is not None and "postcode" in fields:
        w = Window.partitionBy("latitude", "longitude").orderBy("postcode")
        sites = sites.withColumn("_k", F.row_number().over(w)).filter(F.col("_k") <= per_position).drop("_k")
    elif per_position is not None:
        sites = sites.dropDuplicates(["latitude", "longitude"])
    cells = neighbourhood_cells(sites, grid)
    return CellIndex(cells=cells, grid=grid, broadcast=9 * n_usable <= broadcast_limit,
                     radius_m=radius_m)


def with_cell(points: DataFrame, index: CellIndex, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Add each point's own cell, ``_cy`` and ``_cx``."""
    return points.withColumn("_cy", index.grid.band(F.col(lat))).withColumn("_cx", index.grid.cell(F.col(lon), F.col("_cy")))


def join_cells(keyed: DataFrame, index: CellIndex) -> DataFrame:
    """Left-join rows with ``_cy`` and ``_cx`` to their cell's candidate list (``_candidates``, maybe null)."""
    cells = F.broadcast(index.cells) if index.broadcast else index.cells
    return keyed.join(cells, on=["_cy", "_cx"], how="left").drop("_cy", "_cx")


def attach_candidates(points: DataFrame, index: CellIndex, lat: str = "lat",
                      lon: str = "lon") -> DataFrame:
    """Left-join each point to its cell's candidate list (``_candidates``, maybe null)."""
    return join_cells(with_cell(points, index, lat, lon), index)


def nearest_postcode(points: DataFrame, gazetteer: DataFrame, radius_m: float = DEFAULT_RADIUS_M,
                     lat: str = "lat", lon: str = "lon", index: CellIndex | None = None,
                     distinct_points: bool = False) -> DataFrame:
    """Add the nearest postcode within ``radius_m`` to every row of ``points``.

    Adds ``postcode, admin_district, region, latitude, longitude, distance_m``, all null
    when no position is within reach.  Equal distances go to the smaller postcode (binary
    order).  Rows keep their other columns; rows with missing coordinates stay unmatched.

    With a broadcast index every row is matched where it sits (map-only).  Otherwise the
    search runs once per distinct coordinate pair and the result is joined back to the
    rows; pairs on a thousandth of all rows or more, of which there can't be more than a
    thousand, are joined through a broadcast instead of the shuffle, so one heavily repeated
    coordinate never lands in a single task.
    """
    index = index or build_index(gazetteer, radius_m)
    if index.broadcast or distinct_points:
        return _match(points, index, lat, lon)
    keys = [lat, lon]
    counted = points.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    checkpoint_root(points.sparkSession)
    matched = _match(counted, index, lat, lon).checkpoint()
    total = matched.agg(F.sum("_rows")).first()[0] or 0
    hot = matched.filter(F.col("_rows") * HOT_SHARE >= total).drop("_rows")
    hot_rows = points.join(F.broadcast(hot), on=keys, how="inner")
    cold_rows = (points.join(F.broadcast(hot.select(*keys)), on=keys, how="left_anti")
                 .join(matched.drop("_rows"), on=keys, how="left"))
    out_cols = points.columns + MATCH_COLUMNS
    return hot_rows.select(*out_cols).unionByName(cold_rows.select(*out_cols))


def _match(points: DataFrame, index: CellIndex, lat: str, lon: str) -> DataFrame:
    return best_candidate(attach_candidates(points, index, lat, lon), index, lat, lon)


def best_candidate(joined: DataFrame, index: CellIndex, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Score the ``_candidates`` attached to each point and keep the nearest within reach.

    Each candidate is scored as a small ``(distance, postcode, position)`` struct, so the
    minimum is taken over those alone and ties go to the smaller postcode; the winner's
    attributes are then read from the candidate array by position.
    """
    candidates = F.col("_candidates")

    def score(c: Column, i: Column) -> Column:
        return F.struct(haversine_m(F.col(lat), F.col(lon), c["latitude"], c["longitude"]).alias("d"),
                        c["postcode"].alias("p"), i.alias("i"))

    best = F.array_min(F.filter(F.transform(candidates, score),
                                lambda s: s["d"] <= F.lit(float(index.radius_m))))
    winner = F.get(candidates, best["i"])
    columns = [c for c in joined.columns if c != "_candidates"]
    return joined.select(*columns, *[winner[f].alias(f) for f in CANDIDATE_FIELDS],
                         best["d"].alias("distance_m"))


def _within(index: CellIndex, lat: str, lon: str, fields: list[str]) -> Column:
    def score(c: Column) -> Column:
        return F.struct(haversine_m(F.col(lat), F.col(lon), c["latitude"], c["longitude"]).alias("distance_m"),
                        *[c[f].alias(f) for f in fields])
    scored = F.transform(F.col("_candidates"), score)
    return F.filter(scored, lambda s: s["distance_m"] <= F.lit(float(index.radius_m)))


def k_nearest_postcodes(points: DataFrame, gazetteer: DataFrame, k: int = 3,
                        radius_m: float = DEFAULT_RADIUS_M, lat: str = "lat",
                        lon: str = "lon") -> DataFrame:
    """Up to ``k`` postcodes within the radius of each point, ranked by distance then postcode.

    One row per point and candidate: the point's columns, ``rank`` (1-based), ``postcode``
    and ``distance_m``.  Points without candidates give no rows.
    """
    index = build_index(gazetteer, radius_m, per_position=k, fields=["postcode"])
    joined = attach_candidates(points, index, lat, lon)
    ranked = F.slice(F.array_sort(_within(index, lat, lon, ["postcode"])), 1, k)
    return (joined.select(*points.columns, F.posexplode(ranked).alias("_pos", "_c"))
            .select(*points.columns, (F.col("_pos") + 1).cast("int").alias("rank"),
                    F.col("_c.postcode").alias("postcode"), F.col("_c.distance_m").alias("distance_m")))


def positions_within_radius(points: DataFrame, gazetteer: DataFrame,
                            radius_m: float = DEFAULT_RADIUS_M, lat: str = "lat",
                            lon: str = "lon") -> DataFrame:
    """Number of ``points`` within the radius of each gazetteer position.

    Returns ``latitude, longitude, n_points`` for positions with at least one point.
    Postcodes sharing a position share the count, so the search runs per distinct
    position and the explode stays bounded by local density.
    """
    index = build_index(gazetteer, radius_m, per_position=1, fields=["latitude", "longitude"])
    joined = attach_candidates(points.select(lat, lon), index, lat, lon)
    hits = joined.select(F.explode(_within(index, lat, lon, ["latitude", "longitude"])).alias("_c"))
    return (hits.groupBy(F.col("_c.latitude").alias("latitude"), F.col("_c.longitude").alias("longitude"))
            .agg(F.count(F.lit(1)).alias("n_points")))
