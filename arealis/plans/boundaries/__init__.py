"""Jobs that prepare and measure boundary layers and compute their spatial relationships."""
