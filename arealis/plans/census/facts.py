"""Build, load and validate the census fact table, keyed by small area."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from arealis.functions.aggregates import strict_sum
from arealis.functions.text import is_in_sql
from arealis.operators.measures import Measures
from arealis.plans.census.cells import ColumnMap, filter_by_breakdown
from arealis.plans.census.dictionary import RESIDENTS_VARIABLE, included_variables
from arealis.plans.census.layouts import catalogue_files, variable_columns
from arealis.plans.postcodes.directory import clean_directory, parent_links
from arealis.runtime import repartition_by_size
from arealis.sources.census_delivery import CensusDelivery
from arealis.sources.store import DatasetStore
from arealis.sources.tables import InputTables

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Edition:
    """The sources for one census year, grouped by the geographic level at which they are published."""

    year: int
    by_small_area: tuple[str, ...]
    by_output_area: tuple[str, ...]

    @property
    def sources(self) -> tuple[str, ...]:
        return self.by_small_area + self.by_output_area

    @property
    def dataset(self) -> str:
        return f"census_facts_{self.year}"


CENSUS_2011 = Edition(2011, by_small_area=("ew2011",), by_output_area=("scotland",))
CENSUS_2021 = Edition(2021, by_small_area=(), by_output_area=("ew2021", "scotland"))


def build_facts(
    delivery: CensusDelivery,
    dictionary: DataFrame,
    hierarchy: DataFrame,
    edition: Edition,
    variables: Sequence[str] | None = None,
    every_area: bool = True,
    rural_urban: str | None = None,
) -> Measures:
    """Build and materialise one row per small area (``geo_id``) with every included variable in the edition's files.

    Output areas are summed into each of their parent small areas in ``hierarchy``. A value is null if it is missing,
    if any input to its sum cannot be parsed, or if it is duplicated in a source published at small-area level.

    Pass ``variables`` to skip parsing all other cells. The other files are still scanned for their area codes unless
    ``every_area`` is false. Pass ``rural_urban``, such as ``Total``, to skip the other breakdowns.
    """
    column_map = ColumnMap.of(
        variable_columns(delivery.files, included_variables(dictionary))
    )
    column_map = column_map.only("source", edition.sources)
    selected_map = (
        column_map if variables is None else column_map.only("name", variables)
    )

    # Join lines to their parent areas before exploding them into cells, to keep the shuffle small.
    is_small_area = is_in_sql("source", edition.by_small_area)
    lines = (
        (column_map if every_area else selected_map)
        .split(delivery.lines)
        .where("geo_id is not null")
    )
    lines = (
        (lines if rural_urban is None else filter_by_breakdown(lines, rural_urban))
        .join(
            parent_links(hierarchy, "oa11cd", "lsoa11cd"),
            expr(f"geo_id = oa11cd and not {is_small_area}"),
            "left",
        )
        .where(f"{is_small_area} or lsoa11cd is not null")
        .selectExpr(
            "file_id",
            "fields",
            "coalesce(lsoa11cd, geo_id) as geo_id",
            f"{is_small_area} as whole",
        )
    )
    # Partition by area so each task only holds the aggregates for its own areas and cells are never shuffled.
    lines = repartition_by_size(
        lines,
        max(selected_map.most_per_line, len(lines.columns)) * delivery.lines.count(),
        "geo_id",
    )
    value = when(expr("count(*) = 1 or not any(whole)"), strict_sum("value"))
    sums = (
        selected_map.cells(lines, "left")
        .groupBy("geo_id", "slot")
        .agg(value.alias("value"))
    )
    facts = Measures.store_cells(sums, ["geo_id"], selected_map.names)
    return facts if variables is None else facts.select(variables)


def facts_from(
    tables: InputTables,
    edition: Edition = CENSUS_2011,
    *,
    delivery: CensusDelivery | None = None,
    variables: Sequence[str] | None = None,
    every_area: bool = True,
    rural_urban: str | None = None,
) -> Measures:
    """Load the edition's saved facts, or call :func:`build_facts` if none are saved or ``delivery`` is given."""
    if delivery is None and (saved := tables.saved(edition.dataset)) is not None:
        facts = Measures.from_wide(saved, ["geo_id"])
        return facts if variables is None else facts.select(variables)
    delivery = delivery or CensusDelivery.from_tables(tables)
    hierarchy = load_hierarchy(tables)
    return build_facts(
        delivery,
        tables["variable_names"],
        hierarchy,
        edition,
        variables,
        every_area,
        rural_urban,
    )


def load_hierarchy(tables: InputTables) -> DataFrame:
    """Load the saved lookup from output areas to small areas, falling back to the postcode directory."""
    if (saved := tables.saved("area_lookup")) is not None:
        return saved
    return clean_directory(tables["postcode_directory"].select("oa11cd", "lsoa11cd"))


def read_delivery(
    tables: InputTables,
    edition: Edition,
    folder: str | None = None,
    dictionary: DataFrame | None = None,
    numbered: bool = False,
) -> CensusDelivery:
    """Read the edition's CSV files in ``folder`` that are required by ``dictionary`` (default: ``variable_names``).

    If no folder is given, only the required files are first restored from the input tables.
    """
    dictionary = tables["variable_names"] if dictionary is None else dictionary

    def filter_required_files(files: DataFrame) -> DataFrame:
        required_files = catalogue_files(files, dictionary).where(
            f"wanted and {is_in_sql('source', edition.sources)}"
        )
        return required_files.select(files.columns)

    folder = (
        folder
        or CensusDelivery(
            filter_required_files(tables["census_files"]), tables["census_lines"]
        ).lay_out()
    )
    return CensusDelivery.from_folder(
        tables.spark, folder, filter_required_files, numbered
    )


def select_residents(facts: Measures) -> DataFrame:
    return facts.rows.select(
        *facts.keys, facts.value(RESIDENTS_VARIABLE).alias("residents")
    )


def rates_per_resident(facts: Measures, exempt: Collection[str] = ()) -> Measures:
    """Divide every other variable by the resident count, unless it is ``exempt``.

    Areas without residents are dropped, and missing values stay null.
    """
    rates = facts.per(RESIDENTS_VARIABLE, exempt)
    return Measures(
        rates.rows.where("denominator > 0").drop("denominator"), rates.names
    )


def summarise_missing_values(facts: Measures) -> DataFrame:
    """Summarise each variable with nulls: ``name``, ``n_null``, ``n_areas`` and the ``first_geo_id`` affected."""
    by_variable = facts.long().groupBy("name")
    return by_variable.agg(
        expr("count_if(value is null) as n_null"),
        expr("count(*) as n_areas"),
        expr("min(if(value is null, geo_id, null)) as first_geo_id"),
    ).where("n_null > 0")


def passes_validation(facts: Measures, dataset: str) -> bool:
    """Return whether the facts have no nulls, logging any variables that prevent ``dataset`` from being saved."""
    if facts.known_complete:
        return True
    null_variables = sorted(
        name
        for (name,) in facts.long()
        .where("value is null")
        .select("name")
        .distinct()
        .collect()
    )
    if null_variables:
        logger.warning(
            "%s is not saved, because census values are missing for: %s",
            dataset,
            ", ".join(null_variables),
        )
    return not null_variables


def save_if_valid(store: DatasetStore, facts: Measures, edition: Edition) -> bool:
    """Overwrite the edition's wide table if the facts pass validation, and return whether they passed."""
    if is_valid := passes_validation(facts, edition.dataset):
        store.save(edition.dataset, facts.wide())
    return is_valid
