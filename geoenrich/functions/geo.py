"""Geographic column expressions: haversine distance, bounding boxes and grid cells."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Mean Earth radius in metres (IUGG), the sphere used for every distance.
EARTH_RADIUS_M = 6_371_008.8


@dataclass(frozen=True)
class BoundingBox:
    """An inclusive latitude/longitude box in degrees."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float

    def contains(self, lat: Column, lon: Column) -> Column:
        """True when both values are inside the box, bounds included; null/NaN never pass."""
        return (lat.between(F.lit(self.lat_min), F.lit(self.lat_max))
                & lon.between(F.lit(self.lon_min), F.lit(self.lon_max))
                & ~F.isnan(lat) & ~F.isnan(lon))


#: The box of interest: the United Kingdom, bounds inclusive.
UK_BOX = BoundingBox(lat_min=49.9, lat_max=60.9, lon_min=-8.6, lon_max=1.8)


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two positions given in degrees."""
    phi1 = F.radians(lat1)
    phi2 = F.radians(lat2)
    half_dphi = F.radians(lat2 - lat1) / 2.0
    half_dlambda = F.radians(lon2 - lon1) / 2.0
    a = (F.pow(F.sin(half_dphi), 2)
         + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(half_dlambda), 2))
    return F.lit(2.0 * radius_m) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


@dataclass(frozen=True)
class Grid:
    """A grid over the whole Earth whose cells are at least one search radius across.

    Latitude is cut into bands.  Every band has its own number of cells around the Earth, fewer
    towards the poles, where degrees of longitude get short, and its last cell borders on its
    first one.  A point and any position within ``radius_m`` of it lie in the same band or in
    neighbouring ones, and, counted in the point's band, in the same cell or in neighbouring ones.
    """

    radius_m: float

    def __post_init__(self):
        if self.radius_m <= 0:
            raise ValueError("radius_m must be positive")

    @property
    def band_degrees(self) -> float:
        return math.degrees(self.radius_m / EARTH_RADIUS_M) * 1.001

    def band(self, lat: Column) -> Column:
        return F.floor((lat + 90.0) / F.lit(self.band_degrees)).cast("long")

    def cells_in(self, band: Column) -> Column:
        """How many cells a band has: as many as stay wide enough at its edge towards the pole,
        a band further on, since the position to be found may lie there."""
        south = band * F.lit(self.band_degrees) - 90.0
        edge = F.greatest(F.abs(south), F.abs(south + self.band_degrees)) + self.band_degrees
        # sin(dlambda / 2) <= sin(d / 2R) / cos(phi)
        ratio = F.lit(math.sin(min(math.pi, self.radius_m / EARTH_RADIUS_M) / 2)) / F.cos(F.radians(edge))
        cells = F.floor(360.0 / (F.degrees(2 * F.asin(ratio)) * 1.001))
        return F.when((edge >= 90) | (ratio >= 1), 1).otherwise(F.greatest(cells, F.lit(1))).cast("long")

    def cell(self, lon: Column, band: Column) -> Column:
        """A longitude's cell in a band, from 0."""
        n = self.cells_in(band)
        return F.pmod(F.floor((lon + 180.0) / 360.0 * n).cast("long"), n)
