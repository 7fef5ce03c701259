"""Joining a large fact table to a lookup table.

Rate lookups grow with days x currencies, not with statement lines, so the usual
plan ships the lookup to every executor and the statement side is never shuffled.
`settle` computes a lookup once, into the shared checkpoint folder, and measures
what it wrote; every join then reads the written rows.  A lookup above the limit is
joined by sort-merge, where adaptive execution splits the tasks of a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxledger.config import BROADCAST_BYTE_LIMIT
from fxledger.session import keep


def settle(lookup: DataFrame, byte_limit: int = BROADCAST_BYTE_LIMIT) -> tuple[DataFrame, bool]:
    """The lookup written once and read back, and whether it may be broadcast.  Its
    size is summed where the rows are: no row is moved for the check."""
    written = keep(lookup, "lookup")
    size = written.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return written, size <= byte_limit


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    condition: Column | list[Column],
    how: str = "left",
    *,
    broadcast: bool | None = None,
) -> DataFrame:
    """Join ``facts`` to ``lookup`` on an equality ``condition``.

    ``broadcast`` comes from :func:`settle` when the same lookup serves several
    joins; otherwise the lookup is settled here.
    """
    if broadcast is None:
        lookup, broadcast = settle(lookup)
    conds = condition if isinstance(condition, list) else [condition]
    return facts.join(F.broadcast(lookup) if broadcast else lookup.hint("merge"), conds, how)
