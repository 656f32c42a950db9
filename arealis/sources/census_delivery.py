"""Read and write census deliveries: sets of CSV files that each have their own header.

Spark's CSV reader would union such files by column position. Lines are therefore read unparsed in a single scan, and
each is parsed later using the header of its source file.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from io import TextIOWrapper
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    monotonically_increasing_id,
    regexp_replace,
    struct,
)

from arealis.operators.ranking import number_rows
from arealis.runtime import materialise, create_empty_df, new_scratch_path
from arealis.sources.files import FileSystem, arrow_location
from arealis.sources.tables import InputTables

MAX_LINES_PER_PART = 500_000

_PART_SUFFIX = "/part-[0-9]+$"
_UNUSED_DELIMITER = "\x1f\x1e\x1d"

# File names that Spark cannot open, or treats as hidden or compressed.
_UNREADABLE_NAME_PATTERN = re.compile(
    r"^[_.]|:|\.(_COPYING_|gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"
)
# Marks a directory whose paths are percent-encoded to avoid those unreadable names.
_ENCODED_PATHS_MARKER = "_ENCODED_PATHS"


@dataclass(frozen=True)
class CensusDelivery:
    """The file metadata and raw CSV lines of a census delivery.

    ``files`` has ``file_id, file_path, csv_header``; ``lines`` has ``file_id, csv_line`` and optionally ``line_id``.
    """

    files: DataFrame
    lines: DataFrame

    @classmethod
    def from_tables(cls, tables: InputTables) -> CensusDelivery:
        return cls(tables["census_files"], tables["census_lines"])

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        choose: Callable[[DataFrame], DataFrame] = lambda df: df,
        numbered: bool = False,
    ) -> CensusDelivery:
        """Load a directory recursively. A large file may be a directory of ``part-N`` files, each with a header.

        ``choose`` filters the listing by ``file_path``; excluded files are never opened. Raises ``ValueError`` if a
        selected file's name prevents Spark from reading it as text. A later filter on ``file_id`` also prunes the scan.

        ``numbered`` adds a 1-based ``line_id``, ordered by path and then by position in the file. This costs one sort.
        """
        parts = choose(spark.createDataFrame(_list_parts(spark, folder))).toArrow()
        if unreadable := parts.filter(~pc.field("readable"))["file_path"].to_pylist():
            raise ValueError(
                f"these census files cannot be read under their names: {', '.join(sorted(unreadable))}"
            )
        files_df = spark.createDataFrame(
            parts.group_by(["file_id", "file_path"]).aggregate([("path", "min")])
        )
        files_df = files_df.mapInArrow(
            _read_headers, "file_id string, file_path string, csv_header string"
        )
        if not parts.num_rows:
            return cls(
                files_df, create_empty_df(spark, "file_id string, csv_line string")
            )
        lines_df = spark.read.csv(
            _to_glob_patterns(parts),
            "csv_line string",
            sep=_UNUSED_DELIMITER,
            quote="",
            header=True,
        )
        if not numbered:
            return cls(files_df, lines_df.select(_file_id(), "csv_line"))
        sort_key = struct(
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id(),
        )
        keyed_df = materialise(
            lines_df.select(_file_id(), "csv_line", sort_key.alias("line_order"))
        )
        return cls(
            files_df,
            materialise(
                number_rows(keyed_df, ["line_order"], "line_id").drop("line_order")
            ),
        )

    def lay_out(self) -> str:
        """Write each file to its relative path in a new scratch directory, and return that directory.

        Lines with no matching file are dropped. Large files are split into parts so that no single task writes a
        whole one.
        """
        spark = self.files.sparkSession
        file_system = FileSystem(spark, folder := new_scratch_path(spark, "delivery"))
        file_system.create(f"{folder}/{_ENCODED_PATHS_MARKER}", "")
        file_system.make_folder(f"{folder}-drafts")
        output_uri = file_system.absolute(folder)

        def write_part(parts: pa.Table, lines: pa.Table) -> pa.Table:
            [part], (arrow_fs, root) = parts.to_pylist(), arrow_location(output_uri)
            path = (
                f"{root}/{_encode_path(part['file_path'])}"
                + f"/part-{part['part']:05d}" * (part["n_parts"] > 1)
            )
            csv_lines = lines.sort_by("line_id")["csv_line"].fill_null("").to_numpy()
            with arrow_fs.open_output_stream(
                staging_path := f"{root}-drafts/{uuid.uuid4().hex}"
            ) as stream:
                stream.write("\n".join([part["csv_header"], *csv_lines, ""]).encode())
            arrow_fs.create_dir(posixpath.dirname(path))
            arrow_fs.move(staging_path, path)
            return pa.table({"n_lines": [len(csv_lines)]})

        part_counts_df = self.lines.groupBy("file_id").agg(
            ceil(count("*") / MAX_LINES_PER_PART).alias("n_parts")
        )
        files_df = self.files.join(part_counts_df, "file_id", "left").fillna(
            {"n_parts": 1}
        )
        parts_df = files_df.selectExpr("*", "explode(sequence(0, n_parts - 1)) as part")
        lines_df = self.lines.join(files_df, "file_id")
        lines_df = lines_df.selectExpr(
            *self.lines.columns, "pmod(hash(line_id), n_parts) as part"
        )
        cogrouped = parts_df.groupBy("file_id", "part").cogroup(
            lines_df.groupBy("file_id", "part")
        )
        cogrouped.applyInArrow(write_part, "n_lines bigint").write.save(
            format="noop", mode="append"
        )
        return folder


def count_data_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Count the non-empty, non-header lines of every file under a directory.

    Returns ``file_id``, ``file_path`` and ``n_lines``. The count is null if the file's name prevents Spark from
    reading it as text.
    """
    parts = _list_parts(spark, folder)
    counts_df = create_empty_df(spark, "file_id string, n_lines bigint")
    if patterns := _to_glob_patterns(parts.filter(pc.field("readable"))):
        lines_by_path = (
            spark.read.text(patterns)
            .where("value != ''")
            .groupBy(col("_metadata.file_path").alias("path"))
        )
        counts_df = (
            lines_by_path.count()
            .groupBy(_file_id("path"))
            .agg(F.sum(col("count") - 1).alias("n_lines"))
        )
    files_df = spark.createDataFrame(
        parts.group_by(["file_id", "file_path", "readable"]).aggregate([])
    )
    joined_df = files_df.join(counts_df, "file_id", "left")
    return joined_df.selectExpr(
        "file_id", "file_path", "if(readable, coalesce(n_lines, 0), null) as n_lines"
    )


def _list_parts(spark: SparkSession, folder: str) -> pa.Table:
    """List each physical file's ``path`` and ``readable`` flag, with its logical ``file_id`` and ``file_path``."""
    file_system, parts = FileSystem(spark, folder), []
    root = file_system.absolute(folder)
    is_encoded = file_system.exists(f"{folder}/{_ENCODED_PATHS_MARKER}")
    for uri in file_system.walk(folder):
        path = unquote(uri)
        file_id = re.sub(_PART_SUFFIX, "", uri)
        rel_path = unquote(file_id)[len(root) + 1 :]
        is_readable = not _UNREADABLE_NAME_PATTERN.search(posixpath.basename(path))
        if rel_path != _ENCODED_PATHS_MARKER:
            parts.append(
                (
                    file_id,
                    unquote(rel_path).replace("\0", "") if is_encoded else rel_path,
                    path,
                    is_readable,
                )
            )
    schema = pa.schema(
        {
            "file_id": pa.string(),
            "file_path": pa.string(),
            "path": pa.string(),
            "readable": pa.bool_(),
        }
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, part)) for part in parts], schema
    )


def _encode_path(file_path: str) -> str:
    """Percent-encode path segments that Spark would hide or misread, or that would allow path traversal."""
    segments = [quote(segment or "\0", safe=" ") for segment in file_path.split("/")]
    for index, segment in enumerate(segments):
        if _UNREADABLE_NAME_PATTERN.search(segment) or re.search(
            _PART_SUFFIX, f"/{segment}"
        ):
            segments[index] = re.sub(
                "[_.-]", lambda match: f"%{ord(match[0]):X}", segment
            )
    return "/".join(segments)


def _read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        headers = []
        for arrow_fs, path in map(arrow_location, batch["path_min"].to_pylist()):
            with TextIOWrapper(
                arrow_fs.open_input_file(path), "utf-8-sig", errors="replace"
            ) as reader:
                headers.append(reader.readline().removesuffix("\n"))
        yield batch.drop_columns("path_min").append_column(
            "csv_header", pa.array(headers, pa.string())
        )


def _to_glob_patterns(parts: pa.Table) -> list[str]:
    """Escape each path, as Spark treats paths as globs. Explicit paths also reach files in hidden directories."""
    return [
        re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path) for path in parts["path"].to_pylist()
    ]


def _file_id(path: str = "_metadata.file_path") -> Column:
    return regexp_replace(path, _PART_SUFFIX, "").alias("file_id")
