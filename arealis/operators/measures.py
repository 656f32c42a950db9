"""Numeric variables packed into one array column, and their weighted aggregation to target zones."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_set,
    count,
    expr,
    lit,
    posexplode,
    size,
)

from arealis.functions.aggregates import strict_sum
from arealis.functions.text import is_in_sql, literal
from arealis.runtime import materialise_with_metrics, evaluate_once


@dataclass(frozen=True)
class Measures:
    """Key columns plus ``values``, an array that holds the variables in the order of ``names``.

    With this layout a row is joined once rather than once per variable, and the query plan does not grow with the
    number of variables. ``known_complete`` is true if no nulls were observed when the rows were materialised.
    """

    rows: DataFrame
    names: tuple[str, ...]
    known_complete: bool = False

    @classmethod
    def from_cells(
        cls, cells: DataFrame, keys: Sequence[str], names: Sequence[str]
    ) -> Measures:
        """Build from dense ``(keys, slot, value)`` rows: exactly one for each key and index into ``names``."""
        values = expr("sort_array(collect_list(struct(slot, value))).value as `values`")
        return cls(cells.groupBy(*keys).agg(values), tuple(names))

    @classmethod
    def store_cells(
        cls, cells: DataFrame, keys: Sequence[str], names: Mapping[int, str]
    ) -> Measures:
        """Build and materialise from sparse ``(keys, slot, value)`` rows. Only slots that occur become variables."""
        observation = Observation()
        grouped = cells.observe(
            observation, collect_set("slot").alias("slots")
        ).groupBy(*keys)
        cell_sql = "if(slot is null, null, struct(slot, value))"
        grouped = grouped.agg(expr(f"sort_array(collect_list({cell_sql})) as cells"))
        materialised, metrics = materialise_with_metrics(
            grouped, fewest=F.min(size(array_compact("cells.value")))
        )
        slots = [] if metrics["fewest"] is None else sorted(observation.get["slots"])
        slots_sql = f"cast(array({', '.join(map(literal, slots))}) as array<bigint>)"
        padding_sql = f"transform(array_except({slots_sql}, cells.slot), s -> named_struct('slot', s, 'value', double(null)))"
        values = expr(
            f"if(size(cells) = {len(slots)}, cells, sort_array(cells || {padding_sql})).value"
        )
        rows = materialised.select(*keys, evaluate_once(values).alias("values"))
        return cls(
            rows,
            tuple(names[slot] for slot in slots),
            metrics["fewest"] in (None, len(slots)),
        )

    @classmethod
    def from_wide(cls, df: DataFrame, keys: Sequence[str]) -> Measures:
        """Build from a wide DataFrame, treating every non-key column as a variable."""
        columns = [column for column in df.columns if column not in keys]
        names = tuple(
            {f"{key}_": key for key in keys}.get(column, column) for column in columns
        )
        return cls(
            df.select(
                *keys,
                _double_array_column([f"`{column}`" for column in columns]).alias(
                    "values"
                ),
            ),
            names,
        )

    @property
    def keys(self) -> list[str]:
        return [name for name in self.rows.columns if name != "values"]

    def value(self, name: str) -> Column:
        """Return one variable as a column of ``rows``, or a null column if there is no such variable."""
        return expr(self._element(name))

    def select(self, names: Sequence[str]) -> Measures:
        return Measures(
            self.rows.withColumn(
                "values", _double_array_column([self._element(name) for name in names])
            ),
            tuple(names),
        )

    def complete(self) -> Measures:
        """Drop rows in which any variable is null."""
        return Measures(
            self.rows.where("forall(`values`, v -> v is not null)"), self.names
        )

    def per(self, denominator: str, exempt: Collection[str] = ()) -> Measures:
        """Divide the other variables by ``denominator``, which moves to a key column named ``denominator``.

        Division by zero gives null. The ``exempt`` variables, such as densities, are already rates and are unchanged.
        """
        rows = self.rows.withColumn("denominator", self.value(denominator))
        numerators = Measures(rows, self.names).select(
            [name for name in self.names if name != denominator]
        )
        is_exempt = is_in_sql(
            "i", [slot for slot, name in enumerate(numerators.names) if name in exempt]
        )
        rates = expr(
            f"transform(`values`, (v, i) -> if({is_exempt}, v, try_divide(v, denominator)))"
        )
        return Measures(numerators.rows.withColumn("values", rates), numerators.names)

    def wide(self) -> DataFrame:
        """Return one column per variable. Names that collide with a key column get a trailing underscore."""
        keys = self.keys
        columns = [
            f"{self._element(name)} as `{name}{'_' if name in keys else ''}`"
            for name in self.names
        ]
        return self.rows.selectExpr(*keys, *columns)

    def long(self) -> DataFrame:
        """Unpivot to one row per key and variable, with ``name`` and ``value`` columns."""
        return self.cells().select(*self.keys, self.name_of("slot"), "value")

    def cells(self) -> DataFrame:
        return self.rows.select(*self.keys, posexplode("values").alias("slot", "value"))

    def name_of(self, slot: str) -> Column:
        return expr(
            f"get(cast(array({', '.join(map(literal, self.names))}) as array<string>), {slot}) as name"
        )

    def _element(self, name: str) -> str:
        return (
            f"`values`[{self.names.index(name)}]"
            if name in self.names
            else "double(null)"
        )


def apportion(
    measures: Measures,
    weights: DataFrame,
    zone_cols: Sequence[str],
    weight_col: str | None = None,
) -> DataFrame:
    """Compute the weighted sum of every variable per zone, using ``weights`` to map source rows to zones.

    Without ``weight_col``, a source has weight 1 in each of its zones. Returns the zone columns, ``slot``, ``name``,
    ``value`` (null if any term is null), ``n_sources`` and ``n_missing``. Sources without a zone are dropped.
    """
    crosswalk = weights.select(
        *measures.keys,
        *zone_cols,
        (col(weight_col) if weight_col else lit(1.0)).alias("weight"),
    )
    cells = Measures(
        measures.rows.join(crosswalk, measures.keys), measures.names
    ).cells()
    totals = cells.groupBy(*zone_cols, "slot").agg(
        strict_sum(expr("value * weight")).alias("value"),
        count("*").alias("n_sources"),
        expr("count_if(value is null)").alias("n_missing"),
    )
    return totals.select("*", measures.name_of("slot"))


def apportion_measures(
    measures: Measures,
    weights: DataFrame,
    zone_cols: Sequence[str],
    weight_col: str | None,
) -> Measures:
    """Run :func:`apportion` and pack the result into one row per zone."""
    return Measures.from_cells(
        apportion(measures, weights, zone_cols, weight_col), zone_cols, measures.names
    )


def _double_array_column(elements: Sequence[str]) -> Column:
    return expr(f"cast(array({', '.join(elements)}) as array<double>)")
