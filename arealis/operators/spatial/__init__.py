"""Spatial operators.

A *layer* is a DataFrame with a ``geom`` column of multipolygons or a ``point`` column, tagged with its coordinate
system. Polygon geometry is passed between operators as *fragments*: rows with an ``edges`` column of bounded size,
which can be measured directly or dissolved back into polygons.
"""
