"""Helpers for inspecting the shuffles in a query's physical plan."""

import re
from contextlib import redirect_stdout
from io import StringIO

from arealis.runtime import unmarked_writer


def get_planned_shuffles(df):
    """Return the partitioning keys and partition count of each planned shuffle, in reverse execution order."""
    with redirect_stdout(StringIO()) as plan:
        df.explain()
    exchanges = re.findall(
        r" Exchange \w+partitioning\((.*), (\d+)\), [A-Z]", plan.getvalue()
    )
    return [
        (list(dict.fromkeys(re.findall(r"(\w+)#", keys))), int(n_partitions))
        for keys, n_partitions in exchanges
    ]


def record_shuffles(monkeypatch):
    """Return a list that collects the :func:`get_planned_shuffles` output of every DataFrame written afterwards."""
    recorded = []
    for module in ("arealis.runtime", "arealis.sources.store"):
        monkeypatch.setattr(
            f"{module}.unmarked_writer",
            lambda df: recorded.extend(get_planned_shuffles(df)) or unmarked_writer(df),
        )
    return recorded
