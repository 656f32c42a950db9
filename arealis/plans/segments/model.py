"""Fit, save and apply a k-means segmentation model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from arealis.operators.kmeans import (
    assign_clusters,
    fit_centres,
    fixed_start,
    refine_centres,
)
from arealis.operators.measures import Measures
from arealis.plans.census.dictionary import RESIDENTS_VARIABLE
from arealis.plans.segments.features import Scaling, standardise_rates, usable_rates
from arealis.sources.store import DatasetStore
from arealis.sources.tables import InputTables

N_SEGMENTS = 12
SEED = 42
SEGMENTATION_DATASET = "area_segmentation"

_MODEL_SCHEMA = (
    "names array<string>, means array<double>, deviations array<double>, centres array<array<double>>, "
    "exempt array<string>"
)


@dataclass(frozen=True)
class SegmentModel:
    """Fitted parameters for assigning areas to segments. Centre ``i`` corresponds to cluster ``i + 1``."""

    scaling: Scaling
    centres: np.ndarray
    exempt: Sequence[str] = ()

    def score(self, facts: Measures) -> DataFrame:
        """Return the nearest ``cluster`` and ``squared_distance`` for each populated area with all model variables."""
        rates = usable_rates(
            facts.select([RESIDENTS_VARIABLE, *self.scaling.names]), self.exempt
        )
        return assign_clusters(self.scaling.apply(rates), self.centres)

    def save(self, store: DatasetStore, name: str) -> DataFrame:
        row = asdict(self.scaling) | {
            "centres": self.centres.tolist(),
            "exempt": list(self.exempt),
        }
        return store.save(
            name,
            store.spark.createDataFrame(pa.Table.from_pylist([row]), _MODEL_SCHEMA),
        )

    @classmethod
    def read(cls, model_df: DataFrame) -> SegmentModel:
        row = model_df.first()
        return cls(
            Scaling(row.names, row.means, row.deviations),
            np.array(row.centres),
            row.exempt,
        )


def fit_segments(
    facts: Measures, k: int = N_SEGMENTS, seed: int = SEED, exempt: Sequence[str] = ()
) -> tuple[SegmentModel, DataFrame]:
    """Fit k-means and return the model and the standardised areas with their ``cluster``."""
    scaling, vectors = standardise_rates(facts, exempt)
    centres = fit_centres(vectors, k, seed)
    return SegmentModel(scaling, centres, exempt), assign_clusters(
        vectors.rows, centres
    )


def fixed_segments(facts: Measures) -> DataFrame:
    """Cluster the standardised areas with deterministic initialisation. ``cluster`` follows the initial centre order."""
    _, vectors = standardise_rates(facts)
    return assign_clusters(
        vectors.rows, refine_centres(vectors, fixed_start(vectors, N_SEGMENTS))[0]
    )


def segments_from(
    tables: InputTables, facts: Measures
) -> tuple[SegmentModel, DataFrame]:
    """Return the model and the clustered areas, using the saved model if it exists and fitting a new one otherwise."""
    if (model_df := tables.saved(f"{SEGMENTATION_DATASET}_model")) is None:
        return fit_segments(facts)
    fitted_model = SegmentModel.read(model_df)
    return fitted_model, fitted_model.score(facts)


def style_areas(facts: Measures, clustered: DataFrame, styles: DataFrame) -> DataFrame:
    """Return every area with its ``cluster``, ``cluster_name`` and ``colour``, all null for unclustered areas."""
    styled = clustered.join(styles, expr("cluster = cluster_no"), "left").fillna(
        {"cluster_name": ""}
    )
    styled = styled.select("geo_id", "cluster", "cluster_name", "colour")
    return facts.rows.select("geo_id").join(styled, "geo_id", "left")


def save_segmentation(
    store: DatasetStore,
    name: str,
    facts: Measures,
    styles: DataFrame,
    **fit_kwargs: Any,
) -> DataFrame:
    """Fit segments, passing ``fit_kwargs`` to :func:`fit_segments`. Save the model and then the assignments."""
    fitted_model, clustered = fit_segments(facts, **fit_kwargs)
    fitted_model.save(store, f"{name}_model")
    return store.save(name, style_areas(facts, clustered, styles).drop("colour"))
