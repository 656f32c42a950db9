"""The manually maintained data dictionary that maps each country's census variable labels to common names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from arealis.functions.text import clean_label, suffix_duplicate_names
from arealis.operators.ranking import number_rows

RESIDENTS_VARIABLE = "variable_all_usual_residents"


def included_variables(dictionary: DataFrame) -> DataFrame:
    """Return the included dictionary entries, with names normalised in the same way as file headers.

    Duplicate labels get a numeric suffix within their table, as they do within a file header. Duplicate common names
    are suffixed across the whole dictionary. Excluded entries count in both cases, because their columns still appear
    in the files.
    """
    cleaned = dictionary.coalesce(
        1
    ).select(  # Only one row per variable, so use a single partition to avoid a shuffle
        "entry_id",
        "table_code",
        clean_label("scot_name").alias("scot_name"),
        clean_label("eng_wa_name").alias("eng_wa_name"),
        clean_label("common_name").alias("name"),
        "included",
    )
    partition_keys = {
        "scot_name": ["table_code"],
        "eng_wa_name": ["table_code"],
        "name": [],
    }
    suffixed = cleaned.withColumns(
        {
            name: suffix_duplicate_names(name, keys, "entry_id")
            for name, keys in partition_keys.items()
        }
    )
    return suffixed.where("included").drop("included")


def with_ordinals(variables: DataFrame) -> DataFrame:
    numbered = number_rows(variables, ["entry_id"], "ordinal")
    return numbered.select(
        "entry_id", col("ordinal").cast("int"), *variables.columns[1:]
    )
