"""Entry points for the census jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from arealis.operators.measures import Measures
from arealis.operators.spatial.hot_spots import CRITICAL_SCORE, score_hot_spots
from arealis.plans.boundaries.layers import prepare_layer, small_areas
from arealis.plans.boundaries.relations import neighbours
from arealis.plans.census import audits, layouts, screening, summaries
from arealis.plans.census.cells import MAX_COLUMNS, ColumnMap
from arealis.plans.census.dictionary import (
    RESIDENTS_VARIABLE,
    included_variables,
    with_ordinals,
)
from arealis.plans.census.facts import (
    CENSUS_2011,
    CENSUS_2021,
    Edition,
    build_facts,
    facts_from,
    load_hierarchy,
    summarise_missing_values,
    passes_validation,
    rates_per_resident,
    read_delivery,
    save_if_valid,
)
from arealis.plans.census.repair import RepairResult
from arealis.plans.postcodes.directory import clean_directory
from arealis.runtime import collect_bounded, run_concurrently, repartition_scan
from arealis.sources.census_delivery import CensusDelivery, count_data_lines
from arealis.sources.store import DatasetStore
from arealis.sources.tables import InputTables

REPAIRED_FACTS = "census_repaired_2021"
QUARANTINE = "census_quarantine_2021"


def variable_dictionary(
    spark: SparkSession, input_dir: str, *, dictionary_csv: str | None = None
) -> DataFrame:
    """Read the included census variables from CSV and normalise their labels and common names."""
    return with_ordinals(
        included_variables(
            InputTables(spark, input_dir).from_csv("variable_names", dictionary_csv)
        )
    )


def census_file_catalog(
    spark: SparkSession, input_dir: str, *, delivery_dir: str | None = None
) -> DataFrame:
    """List each file in a delivery with its source, table code, line count and whether the dictionary requires it."""
    tables = InputTables(spark, input_dir)
    folder = delivery_dir or CensusDelivery.from_tables(tables).lay_out()
    files = layouts.catalogue_files(
        count_data_lines(spark, folder), tables["variable_names"]
    )
    return files.select("file_path", "source", "table_code", "wanted", "n_lines")


def census_header_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the column labels of every census file, each with a snake-case name that is unique within the file."""
    return layouts.header_labels(
        InputTables(spark, input_dir)["census_files"].drop("file_path")
    )


def census_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the raw text and numeric value of every measure cell in files with a known layout."""
    delivery = CensusDelivery.from_tables(InputTables(spark, input_dir))
    cells = ColumnMap.of(layouts.measure_columns(delivery.files)).read(delivery.lines)
    return cells.select(
        "line_id", "clean_label", "source", "table_code", "geo_id", "raw_text", "value"
    )


def harmonised_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the unaggregated cells of included variables from all sources, mapped to their common names."""
    tables = InputTables(spark, input_dir)
    delivery = CensusDelivery.from_tables(tables)
    column_map = ColumnMap.of(
        layouts.variable_columns(
            delivery.files, included_variables(tables["variable_names"])
        )
    )
    cells = column_map.read(delivery.lines).where("geo_id is not null")
    return cells.select("line_id", "name", "source", "geo_id", "value")


def census_facts_2011(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    delivery_dir: str | None = None,
    dictionary_csv: str | None = None,
    rural_urban: str | None = None,
    saved_dir: str | None = None,
) -> DataFrame:
    """Build the 2011 facts per small area from CSV files. The wide table is saved only if no value is missing.

    For files with a rural/urban breakdown, ``rural_urban`` selects which lines to read, such as ``Total``.
    """
    tables = InputTables(spark, input_dir, saved_dir, dictionary_csv)
    return _build_from_files(
        tables, DatasetStore(spark, output_dir), CENSUS_2011, delivery_dir, rural_urban
    )


def census_facts_2021(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    delivery_dir: str | None = None,
    dictionary_csv: str | None = None,
    rural_urban: str | None = None,
    saved_dir: str | None = None,
) -> DataFrame:
    """Build the 2021 facts per small area, using 2011 data for Scotland. Saved only if no value is missing."""
    tables = InputTables(spark, input_dir, saved_dir, dictionary_csv)
    return _build_from_files(
        tables, DatasetStore(spark, output_dir), CENSUS_2021, delivery_dir, rural_urban
    )


def census_repair_2021(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    delivery_dir: str | None = None,
    dictionary_csv: str | None = None,
    saved_dir: str | None = None,
) -> DataFrame:
    """Return the 2021 facts after correction and imputation, with counts of the imputed and replaced cells in each.

    Duplicates for an output area resolve to the latest numeric value. Missing values are imputed from the per-resident
    rate in the rest of the small area, falling back to the rate across the whole delivery. Quarantined cells are always
    saved as ``census_quarantine_2021``. The wide table is saved as ``census_repaired_2021`` only if no nulls remain.
    """
    tables = InputTables(spark, input_dir, saved_dir)
    store = DatasetStore(spark, output_dir)
    dictionary = tables.from_csv("variable_names", dictionary_csv)
    if delivery_dir:
        delivery = read_delivery(
            tables, CENSUS_2021, delivery_dir, dictionary, numbered=True
        )
    else:
        delivery = CensusDelivery.from_tables(tables)
    result = RepairResult.of(delivery, dictionary, load_hierarchy(tables), CENSUS_2021)
    store.save(QUARANTINE, result.quarantine)
    if passes_validation(facts := result.facts(), REPAIRED_FACTS):
        store.save(REPAIRED_FACTS, facts.wide())
    return result.totals.drop("slot")


def census_wide_table(
    spark: SparkSession, input_dir: str, *, saved_dir: str | None = None
) -> DataFrame:
    """Return the 2011 facts for analysis: one row per small area and one column per variable, in dictionary order."""
    return facts_from(InputTables(spark, input_dir, saved_dir)).wide()


def census_missing_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the variables whose missing values prevent either census edition from being saved."""
    missing_2011, missing_2021 = (
        summarise_missing_values(facts).selectExpr(f"{edition.year} as edition", "*")
        for edition, facts in zip(
            (CENSUS_2011, CENSUS_2021),
            _load_both_editions(InputTables(spark, input_dir)),
        )
    )
    return missing_2011.unionByName(missing_2021)


def census_duplicate_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report duplicate census values for an area, and whether the duplicates conflict."""
    tables = InputTables(spark, input_dir)
    return audits.find_duplicate_cells(
        CensusDelivery.from_tables(tables), tables["variable_names"]
    )


def dictionary_match_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report labels found only in a file or only in the dictionary, which can indicate a failed name match."""
    tables = InputTables(spark, input_dir)
    return audits.find_unmatched_labels(
        CensusDelivery.from_tables(tables), tables["variable_names"]
    )


def variable_screening(
    spark: SparkSession,
    input_dir: str,
    *,
    delivery_dir: str | None = None,
    dictionary_csv: str | None = None,
    rural_urban: str | None = "Total",
    exempt: Sequence[str] = screening.UNDIVIDED,
) -> DataFrame:
    """Profile every 2011 variable, included or not: missing values, variability and most similar included variable.

    For files with a rural/urban breakdown, only the ``rural_urban`` lines are read. ``exempt`` variables are not
    divided by the resident count. A near-constant variable adds nothing to a segmentation, and one that is highly
    correlated with an included variable doubles that variable's weight.
    """
    tables = InputTables(spark, input_dir)
    dictionary = tables.from_csv("variable_names", dictionary_csv)
    all_included = dictionary.withColumn("included", lit(True))
    if delivery_dir:
        delivery = read_delivery(tables, CENSUS_2011, delivery_dir, all_included)
    else:
        delivery = CensusDelivery.from_tables(tables)
    facts = build_facts(
        delivery,
        all_included,
        load_hierarchy(tables),
        CENSUS_2011,
        rural_urban=rural_urban,
    )
    included = collect_bounded(
        included_variables(dictionary).select("name").dropna(),
        MAX_COLUMNS,
        "census variables",
    )
    return screening.screen_variables(facts, included["name"].to_pylist(), exempt)


def census_hot_spots(
    spark: SparkSession,
    input_dir: str,
    *,
    critical_score: float = CRITICAL_SCORE,
    saved_dir: str | None = None,
) -> DataFrame:
    """Detect hot and cold spots in every 2011 per-resident rate, scoring each small area with its adjacent areas.

    The score is the Getis-Ord Gi* statistic over areas with a non-null rate. Areas without geometry have no neighbours.
    """
    tables = InputTables(spark, input_dir, saved_dir)
    areas = repartition_scan(small_areas(tables["area_boundaries"]))
    facts, neighbour_pairs = run_concurrently(
        spark, lambda: facts_from(tables), lambda: neighbours(areas)
    )
    return score_hot_spots(
        rates_per_resident(facts), neighbour_pairs.drop("border_m"), critical_score
    )


def age_rate_table(
    spark: SparkSession, input_dir: str, *, saved_dir: str | None = None
) -> DataFrame:
    """Return the fraction of each small area's 2021 residents in each age band."""
    facts = facts_from(
        InputTables(spark, input_dir, saved_dir),
        CENSUS_2021,
        variables=[RESIDENTS_VARIABLE, *summaries.AGE_BANDS],
    )
    return (
        facts.per(RESIDENTS_VARIABLE)
        .wide()
        .withColumnRenamed("denominator", "residents")
    )


def census_hierarchy_rollup(
    spark: SparkSession, input_dir: str, *, saved_dir: str | None = None
) -> DataFrame:
    """Roll up the 2021 facts to middle areas (MSOAs), districts and countries, propagating nulls."""
    tables = InputTables(spark, input_dir, saved_dir)
    return summaries.roll_up(
        facts_from(tables, CENSUS_2021), clean_directory(tables["postcode_directory"])
    )


def census_change(
    spark: SparkSession, input_dir: str, *, saved_dir: str | None = None
) -> DataFrame:
    """Return the 2011 value, 2021 value and growth ratio of every variable for each English and Welsh small area."""
    change = summaries.compare_editions(
        *_load_both_editions(InputTables(spark, input_dir, saved_dir)),
        countries=("E", "W"),
    )
    return change.withColumnsRenamed({"earlier": "value_2011", "later": "value_2021"})


def choropleth_classes(
    spark: SparkSession,
    input_dir: str,
    *,
    district: str | None = None,
    variable: str = "age_18_to_19",
    saved_dir: str | None = None,
) -> DataFrame:
    """Assign small areas to quartiles of a 2011 rate within their district.

    If a ``district`` name is given, return only that district and include the geometries for mapping.
    """
    tables = InputTables(spark, input_dir, saved_dir)
    hierarchy = clean_directory(tables["postcode_directory"])
    boundaries = tables["area_boundaries"]
    if district is not None:
        hierarchy = hierarchy.join(
            hierarchy.where(hierarchy.ladnm == district).select("ladcd"),
            "ladcd",
            "left_semi",
        )
    facts = facts_from(
        tables, variables=[RESIDENTS_VARIABLE, variable], every_area=False
    )
    classes = summaries.district_quartiles(
        facts, hierarchy, small_areas(boundaries).drop("geom"), variable
    )
    classes = classes.select("ladcd", "geo_id", "geo_name", "rate", "quartile")
    if district is None:
        return classes
    with_geometry = classes.join(small_areas(boundaries).drop("geo_name"), "geo_id")
    return prepare_layer(with_geometry.select(*classes.columns, "geom"), "lsoa")


def _build_from_files(
    tables: InputTables,
    store: DatasetStore,
    edition: Edition,
    folder: str | None,
    rural_urban: str | None,
) -> DataFrame:
    facts = facts_from(
        tables,
        edition,
        delivery=read_delivery(tables, edition, folder),
        rural_urban=rural_urban,
    )
    save_if_valid(store, facts, edition)
    return facts.long()


def _load_both_editions(tables: InputTables) -> list[Measures]:
    return run_concurrently(
        tables.spark,
        lambda: facts_from(tables, CENSUS_2011),
        lambda: facts_from(tables, CENSUS_2021),
    )
