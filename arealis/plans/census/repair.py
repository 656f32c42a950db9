"""Build a usable fact table from a delivery with corrected lines, unparseable cells and missing areas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from arealis.operators.imputation import impute_totals
from arealis.operators.measures import Measures
from arealis.plans.census.cells import ColumnMap
from arealis.plans.census.dictionary import RESIDENTS_VARIABLE, included_variables
from arealis.plans.census.facts import Edition
from arealis.plans.census.layouts import variable_columns
from arealis.plans.postcodes.directory import parent_links
from arealis.runtime import run_concurrently, repartition_by_size, materialise
from arealis.sources.census_delivery import CensusDelivery


@dataclass(frozen=True)
class RepairResult:
    """The repaired totals and quarantined cells of a census delivery.

    ``totals`` holds ``value``, ``n_filled`` and ``n_replaced`` for each small area and each variable in ``names``.

    ``quarantine`` holds the rejected cells with their file, ``raw_text`` and ``reason``: ``missing``, ``unreadable``
    or ``replaced``. For replaced cells, ``replaced_by`` is the ID of the superseding line.
    """

    totals: DataFrame
    quarantine: DataFrame
    names: tuple[str, ...]

    @classmethod
    def of(
        cls,
        delivery: CensusDelivery,
        dictionary: DataFrame,
        hierarchy: DataFrame,
        edition: Edition,
    ) -> RepairResult:
        """Repair the edition's sources that are published at output-area level. Lines must have a ``line_id``.

        Cells are deduplicated by keeping the latest non-null value. An output area with no value is imputed as its
        resident count times the rate of its small area, falling back to the rate across the whole delivery; see
        :func:`impute_totals`.
        """
        column_map = ColumnMap.of(
            variable_columns(delivery.files, included_variables(dictionary))
        )
        column_map = column_map.only("source", edition.by_output_area)
        parsed = (
            column_map.read(delivery.lines)
            .where("geo_id is not null")
            .withColumnRenamed("geo_id", "oa11cd")
        )
        spark = parsed.sparkSession
        cells, links = run_concurrently(
            spark,
            lambda: materialise(
                parsed.select(
                    "line_id", "file_id", "name", "oa11cd", "slot", "raw_text", "value"
                )
            ),
            lambda: materialise(
                parent_links(hierarchy, "oa11cd", "lsoa11cd").withColumnRenamed(
                    "lsoa11cd", "geo_id"
                )
            ),
        )
        cell_values = cells.select("oa11cd", "slot", "line_id", "value")
        n_values = len(cell_values.columns) * cell_values.count()
        latest = materialise(
            _latest_numeric_values(repartition_by_size(cell_values, n_values, "oa11cd"))
        )
        deduplicated, quarantine = run_concurrently(
            spark,
            lambda: Measures.store_cells(
                repartition_by_size(latest, n_values, "oa11cd"),
                ["oa11cd"],
                column_map.names,
            ),
            lambda: materialise(_quarantine_cells(cells, latest)),
        )
        replaced = (
            quarantine.where("reason = 'replaced'")
            .join(links, "oa11cd")
            .groupBy("geo_id", "name")
        )
        totals = impute_totals(deduplicated, RESIDENTS_VARIABLE, links, ["geo_id"])
        totals = totals.join(
            materialise(replaced.agg(count("*").alias("n_replaced"))),
            ["geo_id", "name"],
            "left",
        )
        return cls(
            materialise(totals.fillna({"n_replaced": 0})),
            quarantine,
            deduplicated.names,
        )

    def facts(self) -> Measures:
        cells = self.totals.select("geo_id", "slot", "value")
        cells = repartition_by_size(cells, len(cells.columns) * cells.count(), "geo_id")
        return Measures.from_cells(cells, ["geo_id"], self.names)


def _latest_numeric_values(cells: DataFrame) -> DataFrame:
    line_id_if_numeric = "if(value is null, null, line_id)"
    return cells.groupBy("oa11cd", "slot").agg(
        expr(f"max_by(value, {line_id_if_numeric}) as value"),
        expr(f"max({line_id_if_numeric}) as kept_line"),
        count("value").alias("n_numbers"),
    )


def _quarantine_cells(cells: DataFrame, latest: DataFrame) -> DataFrame:
    corrections = latest.where("n_numbers > 1").selectExpr(
        "oa11cd", "slot", "kept_line as replaced_by"
    )
    replaced = cells.join(materialise(corrections), ["oa11cd", "slot"])
    replaced = replaced.where("value is not null and line_id != replaced_by")
    rejected = replaced.unionByName(
        cells.where("value is null"), allowMissingColumns=True
    )
    reason = "case when raw_text is null then 'missing' when value is null then 'unreadable' else 'replaced' end"
    return rejected.selectExpr(
        "line_id",
        "name",
        f"{reason} as reason",
        "oa11cd",
        "raw_text",
        "replaced_by",
        "file_id",
    )
