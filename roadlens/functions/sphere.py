"""Places on a sphere: distances, and a grid of cells for joining places that are near each other."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_KM = 6371.0


def on_earth(lat: str = "LATITUDE", lon: str = "LONGITUDE") -> Column:
    """Whether both coordinates are there and in range; NaN is not."""
    return F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180)


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance by the haversine formula."""
    north, east = (F.pow(F.sin(F.radians(b - a) / 2), 2) for a, b in ((lat, other_lat), (lon, other_lon)))
    half_chord = north + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * east
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half_chord)))


@dataclass(frozen=True)
class SphereGrid:
    """Cells of at most ``side_km`` in height and width, everywhere on the sphere.

    Bands of equal height run around the sphere. Each is divided into as many columns as its longest circle
    needs, so cells do not narrow towards the poles.
    """

    side_km: float

    @property
    def height(self) -> float:
        return self.side_km / EARTH_KM

    def _columns(self, band: Column) -> Column:
        """Columns of a band, from the latitude in it that is nearest to the equator."""
        middle = (band + 0.5) * self.height - math.pi / 2
        nearest = F.greatest(F.lit(0.0), F.abs(middle) - self.height / 2)
        return F.greatest(F.lit(1), F.ceil(F.cos(nearest) * (2 * math.pi / self.height))).cast("long")

    @staticmethod
    def _turn(lon: Column, columns: Column) -> Column:
        return F.floor((lon + 180) / 360 * columns)

    @staticmethod
    def _number(band: Column, column: Column) -> Column:
        return F.shiftleft(band, 32) + column

    def cell(self, lat: Column, lon: Column) -> Column:
        """The number of the cell that holds a place."""
        band = F.floor((F.radians(lat) + math.pi / 2) / self.height)
        columns = self._columns(band)
        return self._number(band, F.pmod(self._turn(lon, columns), columns))

    def cells_within(self, lat: Column, lon: Column, km: float) -> Column:
        """The numbers of all cells that may hold a place at most ``km`` away, each once."""
        reach = km / EARTH_KM * (1 + 1e-9) + 1e-12
        from_south = F.radians(lat) + math.pi / 2
        last = math.floor(math.pi / self.height)
        bands = F.sequence(
            F.greatest(F.lit(0), F.floor((from_south - reach) / self.height)),
            F.least(F.lit(last), F.floor((from_south + reach) / self.height)),
        )
        # A circle around a pole covers all longitudes.
        span = F.when(F.abs(F.radians(lat)) + reach >= math.pi / 2, 180.0).otherwise(
            F.degrees(F.asin(F.least(F.lit(1.0), math.sin(min(reach, math.pi / 2)) / F.cos(F.radians(lat)))))
        )

        def in_band(band: Column) -> Column:
            columns = self._columns(band)
            west, east = self._turn(lon - span, columns), self._turn(lon + span, columns)
            east = F.least(east, west + columns - 1)
            return F.transform(F.sequence(west, east), lambda c: self._number(band, F.pmod(c, columns)))

        return F.flatten(F.transform(bands, in_band))
