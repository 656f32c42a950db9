"""Cleaning and parsing of labels, cells and numbers in string columns. Columns are passed by name."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
_CSV_FIELD_PATTERN = r'((?:[^,"]++|"[^"]*+")*+),'

# Applied in order, after accented letters have been replaced.
_LABEL_REWRITES = (
    ("[\\p{M}'\"]", ""),
    ("%", "_percent_"),
    ("#", "_number_"),
    ("([a-z])([A-Z])", "$1_$2"),
    ("[^A-Za-z0-9]+", "_"),
    ("^_|_$", ""),
    ("^(?![A-Za-z])", "x"),
)

# Maps each accented letter to the ASCII base letter of its Unicode (NFD) decomposition.
_ACCENT_MAP = {
    letter: base
    for letter in map(chr, range(0xC0, 0x2130))
    if (base := unicodedata.normalize("NFD", letter)[0]).isascii() and base.isalpha()
}


def literal(value: str | int) -> str:
    """Format a string or integer as a SQL literal."""
    return (
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        if isinstance(value, str)
        else f"{value}L"
    )


def is_in_sql(column: str, values: Iterable[str | int]) -> str:
    """Build a SQL ``IN`` predicate, or ``false`` if ``values`` is empty."""
    literals = ", ".join(map(literal, values))
    return f"{column} in ({literals})" if literals else "false"


def clean_cell(text: str) -> Column:
    """Trim spaces and convert empty strings and ``NA`` to null."""
    return expr(f"if(trim({text}) in ('', 'NA'), null, trim({text}))")


def parse_number(text: str) -> Column:
    """Parse a finite decimal with optional sign, exponent and surrounding spaces, or return null if invalid.

    ``-0`` is normalized to 0. A plain cast would also accept ``1f``, ``NaN`` and ``Infinity``.
    """
    return expr(_parse_number_sql(text))


def parse_count(text: str) -> Column:
    """Parse a census count, treating a lone ``-`` as 0 and commas as thousands separators."""
    digits = f"replace({text}, ',')"
    return expr(f"if({text} = '-', 0D, {_parse_number_sql(digits)})")


def _parse_number_sql(text: str) -> str:
    is_finite = f"abs(try_cast({text} as double)) < double('infinity')"
    return f"if({text} rlike {literal(_DECIMAL_PATTERN)} and {is_finite}, try_cast({text} as double) + 0D, null)"


def clean_label(label: str) -> Column:
    """Normalize a label to ASCII snake case: ``% Males`` becomes ``percent_males``, ``16 to 24`` becomes ``x16_to_24``."""
    name = f"translate({label}, '{''.join(_ACCENT_MAP)}', '{''.join(_ACCENT_MAP.values())}')"
    for pattern, replacement in _LABEL_REWRITES:
        name = f"regexp_replace({name}, {literal(pattern)}, {literal(replacement)})"
    return expr(f"lower({name})")


def suffix_duplicate_names(
    name: str, partition_by: Sequence[str], order_by: str
) -> Column:
    """Append ``_2``, ``_3`` and so on to duplicate names within a partition, such as a header or data dictionary."""
    occurrence = f"row_number() over (partition by {', '.join([*partition_by, name])} order by {order_by})"
    return expr(
        f"if({occurrence} = 1, {name}, concat({name}, '_', string({occurrence})))"
    )


def split_csv_record(record: str) -> Column:
    """Split a CSV record with any number of fields into an array, preserving quotes."""
    quote_aware_split = (
        f"regexp_extract_all({record} || ',', {literal(_CSV_FIELD_PATTERN)})"
    )
    return expr(
        f"""if(contains({record}, '"'), {quote_aware_split}, split({record}, ','))"""
    )


def unquote(field: str) -> Column:
    """Strip a CSV field's enclosing quotes, unescape doubled quotes and trim spaces."""
    text = f"trim({field})"
    unescaped = f"""replace(substring({text}, 2, length({text}) - 2), '""', '"')"""
    return expr(f"""if(startswith({text}, '"'), trim({unescaped}), {text})""")
