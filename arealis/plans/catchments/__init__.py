"""Catchments around traffic locations, and apportionment of counts between zone systems."""
