"""Harmonise census files with different layouts into a single fact table keyed by small area."""
