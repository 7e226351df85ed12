"""Joining rows to the groups they belong to when a few groups may hold most rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_LARGE_GROUPS = 10_000


def join_groups(rows: DataFrame, groups: DataFrame, keys: Sequence[str], members: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row per ``keys`` and counts its rows in ``members``.

    ``total`` is the number of rows. A group is large if it holds more than one
    in ``MAX_LARGE_GROUPS`` of them, so there are fewer large groups than that:
    these are broadcast, and their rows stay where they are. The other rows are
    dealt by key, of which none is frequent. Keys must not be NULL; both tables
    are read more than once, so they should be stored.
    """
    large = F.col(members) * MAX_LARGE_GROUPS > total
    frequent = F.broadcast(groups.where(large))
    others = rows.join(frequent.select(*keys), list(keys), "left_anti")
    return rows.join(frequent, list(keys)).unionByName(others.join(groups.where(~large), list(keys)))
