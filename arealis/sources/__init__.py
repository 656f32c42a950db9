"""Readers and writers: input tables, CSV files, census deliveries, shapefiles and named datasets."""
