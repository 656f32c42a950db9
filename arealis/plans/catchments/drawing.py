"""Build catchments: the Voronoi cells of the traffic locations, clipped to land."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from arealis.operators.spatial.box_join import BoxIndex
from arealis.operators.spatial.containment import join_within
from arealis.operators.spatial.layers import StoredPoints, to_degrees
from arealis.operators.spatial.overlay import intersect, merge_fragments
from arealis.operators.spatial.pieces import index_polygons
from arealis.operators.spatial.voronoi import index_voronoi_cells
from arealis.plans.traffic.locations import (
    TrafficFilter,
    location_points,
    load_locations,
    distinct_sites,
)
from arealis.runtime import run_concurrently, repartition_scan
from arealis.sources.tables import InputTables

CATCHMENT_KEYS = ("location_id", "city")
PIECE_KEYS = ("site_id", "feature_id")


def index_land(tables: InputTables) -> BoxIndex:
    return index_polygons(to_degrees(repartition_scan(tables["coastline"])))


@dataclass(frozen=True)
class Catchments:
    """Voronoi catchments. A *site* is a distinct location point; a *piece* is a site's cell clipped to one land feature."""

    locations: DataFrame
    sites: StoredPoints
    land: BoxIndex
    cells: BoxIndex

    @classmethod
    def draw(
        cls,
        tables: InputTables,
        source: DataFrame | TrafficFilter = TrafficFilter(),
        land_loader: Callable[[], BoxIndex] | None = None,
    ) -> Catchments:
        """Build catchments from ``source``, either a DataFrame of locations or a traffic filter that selects them."""

        def load_sites() -> tuple[DataFrame, StoredPoints]:
            locations = (
                load_locations(tables, source)
                if isinstance(source, TrafficFilter)
                else source
            )
            return locations, StoredPoints(
                distinct_sites(locations).select("site_id", "point")
            )

        (locations, sites), land_index = run_concurrently(
            tables.spark, load_sites, land_loader or (lambda: index_land(tables))
        )
        return cls(
            locations,
            sites,
            land_index,
            index_voronoi_cells(sites, land_index.extent).select("site_id"),
        )

    def labels(self) -> DataFrame:
        """Return the locations for each piece that contains its site. Land features across water stay unassigned."""
        return self._with_locations(join_within(self.sites.rows, self.land, "inner"))

    def labels_for_all_land(self) -> DataFrame:
        """Return the locations at each site, used to label every piece of that site's cell."""
        return self._with_locations(self.sites.rows)

    def layer(self) -> DataFrame:
        """Return one row per piece and assigned location. An unassigned piece has one row with null location columns."""
        pieces = merge_fragments(intersect(self.cells, self.land), *PIECE_KEYS).join(
            self.labels(), list(PIECE_KEYS), "left"
        )
        return pieces.select(*PIECE_KEYS, "location_id", "city", "area_m2", "geom")

    def _with_locations(self, sites: DataFrame) -> DataFrame:
        return sites.join(location_points(self.locations), "point").drop("point")
