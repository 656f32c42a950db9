"""Helpers for keying documents, running kernels over their text, and appending the results to the input columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    octet_length,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arealis.llm.kernels.text import TextBatch, iter_text_slices

DOC_KEY_COLUMNS = ["doc", "variant"]
MAX_DOC_ID = 2**63 - 1

Columns = dict[str, Any]


def key_columns(prefix: str = "") -> list[Column]:
    """Return a non-null composite key that sorts by ``doc_id``. ``variant`` distinguishes texts with the same ID."""
    doc_id = col(f"{prefix}doc_id").cast("long")
    text = col(f"{prefix}text").cast("string")
    return [
        coalesce(doc_id, lit(MAX_DOC_ID)).alias("doc"),
        F.hash(text, doc_id.isNull()).alias("variant"),
    ]


def select_keyed_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        *key_columns(), col("doc_id").cast("long"), col("text").cast("string")
    )


def total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def join_by_key(
    docs: DataFrame, results: DataFrame, how: str, *conditions: Column
) -> DataFrame:
    """Join ``docs`` to ``results`` on the document key, aliasing the two sides as ``docs`` and ``found``.

    Uses a sort-merge join to prevent a broadcast: ``results`` grows with the corpus and compresses so well that Spark
    underestimates its size.
    """
    key_conditions = [
        key == col(f"found.{name}")
        for key, name in zip(key_columns("docs."), DOC_KEY_COLUMNS)
    ]
    return docs.alias("docs").join(
        results.hint("merge").alias("found"), [*key_conditions, *conditions], how
    )


def non_conflicting_columns(
    df: DataFrame, names: Iterable[str], prefix: str = ""
) -> list[str]:
    """Return the quoted names of the columns that are not in ``names``, ignoring case."""
    excluded = {name.lower() for name in names}
    return [
        f"{prefix}`{name.replace('`', '``')}`"
        for name in df.columns
        if name.lower() not in excluded
    ]


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def make_text_udf(kernel: Callable[..., Columns], ddl: str) -> Callable[..., Column]:
    """Wrap ``kernel`` in an Arrow UDF that returns a struct.

    ``kernel`` receives a slice of the texts and the matching slice of any additional arguments.
    """
    schema = ddl_to_arrow_schema(ddl)

    def apply_kernel(text: pa.Array, *args: pa.Array) -> pa.Array:
        parts = (
            kernel(TextBatch.read(text[rows]), *(arg[rows] for arg in args))
            for rows in iter_text_slices(text)
        )
        return pa.concat_batches(
            [pa.record_batch(part, schema) for part in parts]
        ).to_struct_array()

    return arrow_udf(apply_kernel, ddl)


def annotate_documents(
    docs: DataFrame,
    kernel: Callable[..., Columns],
    ddl: str,
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Append the columns that ``kernel`` computes from each text.

    ``lookup`` must have at most one row per document key. It is left-joined to ``docs``, and its non-key columns are
    passed to ``kernel`` as additional arguments, which are null for unmatched documents.
    """
    df = docs.alias("docs") if lookup is None else join_by_key(docs, lookup, "left")
    extra_args = (
        []
        if lookup is None
        else non_conflicting_columns(lookup, DOC_KEY_COLUMNS, "found.")
    )
    result = make_text_udf(kernel, ddl)(col("docs.text").cast("string"), *extra_args)
    return df.select(
        *non_conflicting_columns(docs, ddl_to_arrow_schema(ddl).names, "docs."),
        inline(array(result)),
    )
