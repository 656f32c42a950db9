"""Geodemographic segmentation: small areas clustered by their census rates."""
