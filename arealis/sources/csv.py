"""Read and write CSV files with explicit schemas and RFC 4180 quoting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from arealis.functions.text import literal
from arealis.runtime import new_scratch_path

NULL_VALUE = "NA"
# Null marker for files that must round-trip exactly, including the strings "" and "NA".
LOSSLESS_NULL_VALUE = "\\N"

_ESCAPES = {
    "\\": r"\s",
    "\n": r"\n",
    "\r": r"\r",
    "\0": r"\0",
    "\N{BYTE ORDER MARK}": r"\m",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    *,
    header: bool = True,
    missing: str = NULL_VALUE,
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV file, or all ``*.csv`` files under a directory.

    Schema columns are matched by name if there is a header, and by position otherwise. Extra columns are ignored.
    ``multi_line`` allows line breaks inside values, but limits parallelism to one task per file.
    """
    options = dict(
        header=header,
        escape='"',
        multiLine=multi_line,
        recursiveFileLookup=True,
        pathGlobFilter="*.csv",
    )
    target_schema = file_schema = StructType.fromDDL(schema)
    if header:
        header_cols = spark.read.csv(path, **options).columns
        if missing_cols := [
            name for name in target_schema.names if name not in header_cols
        ]:
            raise ValueError(f"{path} has no columns named {missing_cols}")
        file_schema = StructType(
            [
                (
                    target_schema[n]
                    if n in target_schema.names
                    else StructField(n, StringType())
                )
                for n in header_cols
            ]
        )
    return spark.read.csv(
        path, file_schema, enforceSchema=not header, nullValue=missing, **options
    ).select(target_schema.names)


def write_csv(
    df: DataFrame,
    folder: str,
    *,
    header: bool = True,
    missing: str = NULL_VALUE,
    split_by: str | None = None,
) -> None:
    """Write CSV part files to a new directory, optionally partitioned by ``split_by``. Whitespace is preserved."""
    writer = df.write.partitionBy(split_by) if split_by else df.write
    writer.csv(
        folder,
        header=header,
        nullValue=missing,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def round_trip_csv(df: DataFrame) -> DataFrame:
    """Write a table as CSV, the format in which it is published, and read it back with the same schema."""
    spark = df.sparkSession
    folder = new_scratch_path(spark, "csv")
    write_csv(escape_strings(df), folder, missing=LOSSLESS_NULL_VALUE)
    return unescape_strings(
        spark.read.csv(
            folder, df.schema, header=True, escape='"', nullValue=LOSSLESS_NULL_VALUE
        )
    )


def escape_strings(df: DataFrame) -> DataFrame:
    """Escape strings so that none matches the null marker or contains a line break. This keeps files splittable."""
    return _replace_in_strings(df, list(_ESCAPES.items()))


def unescape_strings(df: DataFrame) -> DataFrame:
    return _replace_in_strings(
        df, [(escape, char) for char, escape in reversed(_ESCAPES.items())]
    )


def _replace_in_strings(
    df: DataFrame, replacements: list[tuple[str, str]]
) -> DataFrame:
    exprs = {name: f"`{name}`" for name in df.columns}
    for name in (name for name, dtype in df.dtypes if dtype == "string"):
        for old, new in replacements:
            exprs[name] = f"replace({exprs[name]}, {literal(old)}, {literal(new)})"
    return df.selectExpr([f"{expr} as `{name}`" for name, expr in exprs.items()])
