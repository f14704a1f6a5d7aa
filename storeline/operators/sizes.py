"""Broadcasting behind a check of the size.

A table that grows with the data is broadcast only while it is measured to be
small; beyond the bound the same join runs as a shuffle join, where adaptive
execution splits hot keys.  The rows are the same either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes under which a measured table may be broadcast; settable per session.
BROADCAST_BYTES_CONF = "storeline.broadcast.maxBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Bytes assumed for a value of variable length, and for each row besides its values.
_TEXT_BYTES, _ROW_BYTES = 40, 32


def row_bytes(df: DataFrame) -> int:
    """An estimate of one row's bytes in a broadcast hash table."""
    return _ROW_BYTES + sum(8 if f.dataType.typeName() not in ("string", "binary") else _TEXT_BYTES
                            for f in df.schema.fields)


def broadcast_if_small(df: DataFrame, rows: int | None = None) -> DataFrame:
    """``df`` with a broadcast hint when its rows fit the bound, else as it is.

    ``rows`` is a known upper bound on the row count.  Without it the rows are
    counted, so ``df`` should then be a stored table and not a long plan.
    """
    bound = int(df.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)))
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n * row_bytes(df) <= bound else df


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet and read it back: later steps reuse it and recover from it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Rows that one task of a sort or a grouping holds, about; more rows make more tasks.
ROWS_PER_TASK = 1_000_000


def in_parts(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` to as many tasks as ``rows`` need, so that the memory of one task stays bounded.

    Groupings and joins on the keys reuse this layout.  Rows of one key meet in
    one task: use it where they are few or are only counted.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-int(rows) // ROWS_PER_TASK))
    return df.repartition(tasks, *keys)
