"""Running values along the events of a group, with long groups split over tasks.

A window over a whole group puts all of its events into one task, and one
product or order may hold a large part of all events.  Here events are walked
slice by slice (a day, a range of sequence numbers): one row per slice carries
sums and latest values over to the next, so a task holds one slice of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def along_timeline(events: DataFrame, group: str, slice_col: str, order: list[str],
                   sums: dict[str, str] | None = None, latest: dict[str, str] | None = None,
                   following: dict[str, str] | None = None) -> DataFrame:
    """``events`` with new columns, each named by a key and read from the column it maps to.

    * ``sums``: the sum up to and including the event;
    * ``latest``: the last value that is not NULL, up to and including the event;
    * ``following``: the value of the next event, NULL at the last.

    ``order`` is a total order within a group and agrees with the order of
    ``slice_col``.  Group and slice hold no NULL.  ``events`` is read twice, so
    it should be a stored table or a cheap plan.
    """
    sums, latest, following = sums or {}, latest or {}, following or {}
    at = F.struct(*order)
    per_slice = events.groupBy(group, slice_col).agg(
        *[F.sum(c).alias(f"_sum_{out}") for out, c in sums.items()],
        *[F.max_by(c, F.when(F.col(c).isNotNull(), at)).alias(f"_last_{out}") for out, c in latest.items()],
        *[F.min_by(c, at).alias(f"_first_{out}") for out, c in following.items()])
    across = Window.partitionBy(group).orderBy(slice_col)
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    carried = per_slice.select(
        group, slice_col,
        *[F.coalesce(F.sum(f"_sum_{out}").over(earlier), F.lit(0)).alias(f"_sum_{out}") for out in sums],
        *[F.last(f"_last_{out}", ignorenulls=True).over(earlier).alias(f"_last_{out}") for out in latest],
        *[F.lead(f"_first_{out}").over(across).alias(f"_first_{out}") for out in following])
    inside = Window.partitionBy(group, slice_col).orderBy(*order)
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_last = F.lead(F.lit(1)).over(inside).isNull()
    walked = events.select(
        "*",
        *[F.sum(c).over(so_far).alias(f"_in_{out}") for out, c in sums.items()],
        *[F.last(c, ignorenulls=True).over(so_far).alias(f"_in_{out}") for out, c in latest.items()],
        *[F.lead(c).over(inside).alias(f"_in_{out}") for out, c in following.items()],
        is_last.alias("_is_last"))
    return walked.join(carried, [group, slice_col]).select(
        *events.columns,
        *[(F.col(f"_sum_{out}") + F.coalesce(f"_in_{out}", F.lit(0))).alias(out) for out in sums],
        *[F.coalesce(f"_in_{out}", f"_last_{out}").alias(out) for out in latest],
        *[F.when(F.col("_is_last"), F.col(f"_first_{out}")).otherwise(F.col(f"_in_{out}")).alias(out)
          for out in following])
