"""The postcode directory, postcode coordinates and the geometries derived from them."""
