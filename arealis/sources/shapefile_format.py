"""Binary encoding and decoding of shapefile polygon records (.shp), their index (.shx) and attributes (.dbf)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from struct import calcsize, pack, unpack, unpack_from
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from arealis.kernels.arrays import (
    Shapes,
    chunks,
    expand_run_lengths,
    flatten_list_array,
)

HEADER_BYTES = 100
INDEX_ENTRY_BYTES = 8
MAX_NAME_BYTES = 10
VERTICES_AT_ONCE = 1 << 16

_FILE_CODE, _VERSION = 9994, 1000
_NULL_SHAPE, _POLYGON = 0, 5
_POLYGON_SHAPE_TYPES = (5, 15, 25)  # Polygon, PolygonZ, PolygonM
_POLYGON_HEADER_FORMAT = "<i4d2i"
_DBF_HEADER_FORMAT = "<4BI2H20x"
_FIELD_DESCRIPTOR_FORMAT = "<11sc4xH14x"
# Arrow types for the non-string .dbf field type codes.
_FIELD_TYPES = {
    b"N": pa.int64(),
    b"F": pa.float64(),
    b"L": pa.bool_(),
    b"D": pa.date32(),
}


def encode_shapes(
    geoms: pa.Array, order: np.ndarray | None = None
) -> tuple[bytearray, bytearray]:
    """Encode geometries as .shp and .shx bytes.

    The format distinguishes shells from holes by winding order, so rings are reversed as needed. Geometries are
    processed in ``order``, in chunks, to limit memory use beyond the input and output buffers.
    """
    order = np.arange(len(geoms)) if order is None else order
    shp = bytearray(HEADER_BYTES)
    shx = bytearray(HEADER_BYTES)
    bbox_coords = []
    for chunk in chunks(_count_vertices(geoms)[order] + 1, VERTICES_AT_ONCE):
        shapes = Shapes.read(geoms.take(order[chunk]))
        all_rings, ring_counts = iter(
            np.split(shapes.points, np.cumsum(shapes.ring_sizes))
        ), iter(shapes.polygon_sizes)
        for record_number, n_polygons in enumerate(shapes.shape_sizes, chunk.start + 1):
            shell_flags = [
                position == 0
                for _ in range(n_polygons)
                for position in range(next(ring_counts))
            ]
            rings = [
                ring if _is_clockwise(ring) == is_shell else ring[::-1]
                for is_shell, ring in zip(shell_flags, all_rings)
            ]
            content = (
                _encode_polygon_record(rings) if rings else pack("<i", _NULL_SHAPE)
            )
            shx += pack(">2i", len(shp) // 2, len(content) // 2)
            shp += pack(">2i", record_number, len(content) // 2) + content
        bbox_coords += _box(shapes.points) if len(shapes.points) else ()
    header_tail = pack(
        "<2i4d32x",
        _VERSION,
        _POLYGON,
        *_box(np.array(bbox_coords, float).view(complex)),
    )
    for buffer in (shp, shx):
        buffer[:HEADER_BYTES] = (
            pack(">i20xi", _FILE_CODE, len(buffer) // 2) + header_tail
        )
    return shp, shx


def decode_shapes(
    shp: pa.NativeFile, index: pa.NativeFile, records: Sequence[int]
) -> pa.Array:
    """Decode records into a ``geom`` column. They are fetched in one read, so should be close together in the file.

    Each clockwise ring starts a new polygon, and the counter-clockwise rings that follow it are its holes.
    """
    first, last = min(records), max(records)
    entries = index.read_at(
        INDEX_ENTRY_BYTES * (last - first + 1), HEADER_BYTES + INDEX_ENTRY_BYTES * first
    )
    offsets, lengths = (
        2
        * np.frombuffer(entries, ">i4")
        .astype(np.int64)
        .reshape(-1, 2)[np.subtract(records, first)]
        .T
    )
    offsets += 8
    data = shp.read_at((offsets + lengths).max() - offsets.min(), offsets.min())
    rings = []
    polygon_sizes = []
    shape_sizes = np.zeros(len(records), np.int64)
    for record_index, offset in enumerate(offsets - offsets.min()):
        [shape_type] = unpack_from("<i", data, offset)
        if shape_type == _NULL_SHAPE:
            continue
        if shape_type not in _POLYGON_SHAPE_TYPES:
            raise ValueError(f"shape type {shape_type} is not a polygon")
        *_, n_rings, n_points = unpack_from(_POLYGON_HEADER_FORMAT, data, offset)
        ring_starts = np.frombuffer(
            data, "<i4", n_rings, offset + calcsize(_POLYGON_HEADER_FORMAT)
        )
        points = np.frombuffer(
            data,
            "<c16",
            n_points,
            offset + calcsize(_POLYGON_HEADER_FORMAT) + ring_starts.nbytes,
        )
        for start, stop in zip(ring_starts, [*ring_starts[1:], n_points]):
            rings.append(points[start:stop])
            if start == 0 or _is_clockwise(rings[-1]):
                shape_sizes[record_index] += 1
                polygon_sizes.append(0)
            polygon_sizes[-1] += 1
    points = np.concatenate([np.empty(0, complex), *rings])
    return Shapes(
        points,
        np.array([len(ring) for ring in rings]),
        np.array(polygon_sizes),
        shape_sizes,
    ).write()


def encode_attributes(table: pa.Table) -> bytes:
    """Encode integer and string columns as UTF-8 .dbf bytes. Nulls are stored as blanks."""
    descriptors = bytearray()
    padded_columns = [np.full((table.num_rows, 1), ord(" "), np.uint8)]
    for name, column in zip(table.column_names, table.columns):
        values = pc.ascii_trim(
            column.cast(pa.string()).fill_null("").combine_chunks(), " "
        )
        width = pc.max(pc.binary_length(values)).as_py() or 1
        is_integer = pa.types.is_integer(column.type)
        if len(name.encode()) > MAX_NAME_BYTES:
            raise ValueError(
                f"attribute name {name} is longer than {MAX_NAME_BYTES} bytes"
            )
        descriptors += pack(
            _FIELD_DESCRIPTOR_FORMAT, name.encode(), b"N" if is_integer else b"C", width
        )
        values = (pc.ascii_lpad if is_integer else pc.ascii_rpad)(
            values, width
        )  # Pads by bytes, not characters
        padded_columns.append(
            np.frombuffer(values.buffers()[2], np.uint8, len(values) * width).reshape(
                -1, width
            )
        )
    rows = np.hstack(padded_columns)
    header = pack(
        _DBF_HEADER_FORMAT,
        3,
        70,
        1,
        1,
        len(rows),
        calcsize(_DBF_HEADER_FORMAT) + len(descriptors) + 1,
        rows.shape[1],
    )
    return b"".join([header, descriptors, b"\r", rows, b"\x1a"])


class DbfField(NamedTuple):
    """A .dbf field's name, type and byte range within a record, where its value is stored as text."""

    name: str
    type: pa.DataType
    span: slice

    def convert(self, values: pa.Array) -> pa.Array:
        """Cast raw strings to the field's type. Writers encode nulls as asterisks, a question mark or a zero date."""
        if self.type == pa.string():
            return values
        values = pc.if_else(pc.match_substring_regex(values, r"^[*?]+$"), None, values)
        if self.type == pa.bool_():
            return pc.match_substring_regex(values, "[TtYy]")
        if self.type == pa.date32():
            values = pc.strptime(values, "%Y%m%d", "s", error_is_null=True)
        return values.cast(self.type)


class DbfHeader(NamedTuple):
    """The header of a .dbf file."""

    n_records: int
    head_bytes: int
    row_bytes: int
    fields: list[DbfField]

    @classmethod
    def read(cls, dbf: pa.NativeFile) -> DbfHeader:
        *_, n_records, header_bytes, row_bytes = unpack(
            _DBF_HEADER_FORMAT, dbf.read_at(calcsize(_DBF_HEADER_FORMAT), 0)
        )
        header = dbf.read_at(header_bytes, 0)
        fields = []
        start = 1
        for offset in range(
            calcsize(_DBF_HEADER_FORMAT),
            header_bytes - calcsize(_FIELD_DESCRIPTOR_FORMAT),
            calcsize(_FIELD_DESCRIPTOR_FORMAT),
        ):
            name, type_code, width = unpack_from(
                _FIELD_DESCRIPTOR_FORMAT, header, offset
            )
            # The high byte extends the width of a character field, but holds the decimal count of a numeric field.
            decimals, width = (0, width) if type_code == b"C" else divmod(width, 256)
            arrow_type = _FIELD_TYPES.get(b"F" if decimals else type_code, pa.string())
            fields.append(
                DbfField(
                    name.partition(b"\0")[0].decode("latin-1"),
                    arrow_type,
                    slice(start, start + width),
                )
            )
            start += width
        return cls(n_records, header_bytes, row_bytes, fields)

    def decode(
        self,
        dbf: pa.NativeFile,
        records: range,
        fields: Mapping[str, DbfField],
        code_page: str | None,
    ) -> tuple[dict[str, pa.Array], pa.Array]:
        """Return the given fields of a record range as string columns, and a mask of the non-deleted records."""
        data = dbf.read_at(
            self.row_bytes * len(records),
            self.head_bytes + self.row_bytes * records.start,
        )
        rows = [
            data[offset : offset + self.row_bytes]
            for offset in range(0, len(data), self.row_bytes)
        ]
        encoding = (code_page or "latin-1").strip()
        columns = {
            name: pa.array(
                [row[field.span].decode(encoding).strip(" \0") or None for row in rows],
                pa.string(),
            )
            for name, field in fields.items()
        }
        return columns, pa.array([not row.startswith(b"*") for row in rows], pa.bool_())


def decode_attributes(
    dbf: pa.NativeFile,
    records: range,
    names: Sequence[str],
    code_page: str | None,
    optional_name: str | None = None,
) -> tuple[dict[str, pa.Array], pa.Array]:
    """Call :meth:`DbfHeader.decode` for ``names``, matched case-insensitively on their first ten characters."""
    header = DbfHeader.read(dbf)
    fields_by_name = {field.name.lower(): field for field in header.fields}
    fields = {
        name: fields_by_name[key]
        for name in names
        if (key := name.lower()[:MAX_NAME_BYTES]) in fields_by_name
    }
    if missing := [
        name for name in names if name not in fields and name != optional_name
    ]:
        raise ValueError(f"the shapefile has no attributes named {missing}")
    return header.decode(dbf, records, fields, code_page)


def _count_vertices(geoms: pa.Array) -> np.ndarray:
    polygons, shape_sizes = flatten_list_array(geoms)
    rings, polygon_sizes = flatten_list_array(polygons)
    return np.bincount(
        np.repeat(expand_run_lengths(shape_sizes)[0], polygon_sizes),
        flatten_list_array(rings)[1],
        len(geoms),
    )


def _encode_polygon_record(rings: list[np.ndarray]) -> bytes:
    points = np.concatenate(rings)
    ring_starts = np.cumsum([0, *map(len, rings[:-1])])
    header = pack(
        _POLYGON_HEADER_FORMAT, _POLYGON, *_box(points), len(rings), len(points)
    )
    return (
        header + ring_starts.astype("<i4").tobytes() + points.astype("<c16").tobytes()
    )


def _is_clockwise(ring: np.ndarray) -> bool:
    return np.vdot(ring[:-1] - ring[0], ring[1:] - ring[0]).imag <= 0


def _box(points: np.ndarray) -> tuple[float, ...]:
    return (
        (points.real.min(), points.imag.min(), points.real.max(), points.imag.max())
        if len(points)
        else (0.0,) * 4
    )
