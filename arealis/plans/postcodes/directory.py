"""Transformations of the postcode directory, which maps postcodes to areas and so defines the area hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr, trim

from arealis.functions.codes import postcode_area, postcode_district
from arealis.functions.text import clean_cell
from arealis.operators.joins import first_per_group

HIERARCHY_COLUMNS = (
    "oa11cd",
    "lsoa11cd",
    "msoa11cd",
    "ladcd",
    "lsoa11nm",
    "msoa11nm",
    "ladnm",
)
LEVELS = {
    "oa": ("oa11cd", "lsoa11cd"),
    "lsoa": ("lsoa11cd", "msoa11cd"),
    "msoa": ("msoa11cd", "ladcd"),
}


def clean_directory(directory: DataFrame) -> DataFrame:
    """Clean every column except ``pcd7``, whose spaces are part of its fixed-width format."""
    return directory.withColumns(
        {name: clean_cell(name) for name in directory.columns if name != "pcd7"}
    )


def area_hierarchy(directory: DataFrame) -> DataFrame:
    return clean_directory(directory.select(*HIERARCHY_COLUMNS)).distinct()


def parent_links(hierarchy: DataFrame, child_col: str, parent_col: str) -> DataFrame:
    """Return the distinct non-null child-parent pairs in a cleaned hierarchy. A child may have several parents."""
    return hierarchy.select(child_col, parent_col).dropna().distinct()


def active_postcodes(directory: DataFrame) -> DataFrame:
    """Return the distinct ``pcd7``, ``lsoa11cd`` and ``ladcd`` of postcodes that have not been terminated."""
    return (
        clean_directory(directory)
        .where("doterm is null")
        .select("pcd7", "lsoa11cd", "ladcd")
        .distinct()
    )


def summarise_postcode_areas(directory: DataFrame) -> DataFrame:
    cleaned = clean_directory(directory).withColumn("pcd7", clean_cell("pcd7"))
    return cleaned.groupBy(postcode_area("pcd7").alias("postcode_area")).agg(
        count_distinct("pcd7").alias("n_postcodes"),
        expr("count(distinct pcd7) filter (where doterm is null) as n_live"),
        count_distinct("lsoa11cd").alias("n_small_areas"),
        count_distinct("ladcd").alias("n_districts"),
    )


def find_conflicting_parents(directory: DataFrame) -> DataFrame:
    """Find areas with more than one parent.

    ``main_parent`` is the parent with the most of the area's postcodes, and ``n_elsewhere`` counts the remainder.
    """
    stack_args = ", ".join(
        f"'{level}', {child_col}, {parent_col}"
        for level, (child_col, parent_col) in LEVELS.items()
    )
    postcodes = clean_directory(
        directory.select("pcd7", "oa11cd", "lsoa11cd", "msoa11cd", "ladcd")
    ).distinct()
    links = postcodes.selectExpr(
        f"stack({len(LEVELS)}, {stack_args}) as (level, child_id, parent_id)"
    ).dropna()
    link_counts = links.groupBy("level", "child_id", "parent_id").agg(
        count("*").alias("n")
    )
    child_stats = link_counts.groupBy("level", "child_id").agg(
        count("*").alias("n_parents"),
        expr("min_by(parent_id, struct(-n, parent_id)) as main_parent"),
        expr("sum(n) - max(n) as n_elsewhere"),
    )
    return child_stats.where("n_parents > 1")


def best_fit_districts(directory: DataFrame) -> DataFrame:
    """Map each small area (``geo_id``) to the ``post_district`` that contains the most of its postcodes."""
    postcodes = (
        directory.select("pcd7", trim("lsoa11cd").alias("geo_id")).dropna().distinct()
    )
    counts = postcodes.groupBy(
        "geo_id", postcode_district("pcd7").alias("post_district")
    ).count()
    return first_per_group(counts, ["geo_id"], [-col("count"), "post_district"]).drop(
        "count"
    )


def enrich_postcodes(
    directory: DataFrame, regions: DataFrame, residents: DataFrame
) -> DataFrame:
    """Left join active postcodes to their small area's resident count and region, using the lowest ``region_id``."""
    regions = first_per_group(
        regions.select("geo_id", "region_id", "region_name"), ["geo_id"], ["region_id"]
    )
    areas = regions.join(
        residents.withColumnRenamed("residents", "area_residents"), "geo_id", "full"
    )
    enriched = active_postcodes(directory).join(
        areas.withColumnRenamed("geo_id", "lsoa11cd"), "lsoa11cd", "left"
    )
    return enriched.select(
        "pcd7", "lsoa11cd", "ladcd", "region_id", "region_name", "area_residents"
    )
