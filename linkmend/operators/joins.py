"""Lineage cuts and join helpers: checkpoint reused results, broadcast only checked-size sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, StringType

from linkmend.sources.storage import storage_root

# Bytes up to which a key set is broadcast; beyond it the join shuffles both sides.
BROADCAST_BYTES = 64 << 20
_ROW_BYTES = 16


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the session's shared checkpoint folder and read it from there.

    Used for results that feed several later joins: they are computed once, and a lost executor
    recomputes from the checkpoint instead of from the start of the plan.
    """
    storage_root(df.sparkSession)
    return df.checkpoint()


def _column_bytes(name: str, kind: DataType):
    if isinstance(kind, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(name), F.lit(0)) + 8
    if kind.simpleString().startswith(("array", "map", "struct")):
        return F.octet_length(F.to_json(F.struct(name)))
    return F.lit(8)


def size_in_bytes(df: DataFrame) -> int:
    """About how much memory the rows of ``df`` take, summed over all rows."""
    row = F.lit(_ROW_BYTES)
    for field in df.schema:
        row = row + _column_bytes(field.name, field.dataType)
    return df.agg(F.sum(row.cast("long"))).first()[0] or 0


def checked_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Materialise a small key set once and broadcast it if it takes at most ``max_bytes``.

    The set is checkpointed so measuring it does not run its plan twice; a larger set is returned
    as is and joined with a shuffle.
    """
    small = cut_lineage(df)
    return F.broadcast(small) if size_in_bytes(small) <= max_bytes else small
