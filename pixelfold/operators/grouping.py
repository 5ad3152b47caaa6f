"""Per-group operations that stay parallel under heavy key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelfold.batches import collect_if_small
from pixelfold.sources.tables import materialize

MAX_BROADCAST_GROUPS = 50_000
MAX_BROADCAST_GROUP_BYTES = 64 * 2**20


def top_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int = 1,
    rank: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows of each group. If given, ``rank`` names a column for the 1-based row number.

    Spark applies the window group limit before the shuffle, so each task shuffles at most ``n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn("_position", row_number).where(F.col("_position") <= n)
    return (
        top_rows.withColumnRenamed("_position", rank)
        if rank
        else top_rows.drop("_position")
    )


def join_group_aggregates(
    df: DataFrame,
    aggregates: DataFrame,
    keys: Sequence[str],
    size: str,
    max_broadcast: int = MAX_BROADCAST_GROUPS,
) -> DataFrame:
    """Join rows to their group aggregates on null-safe keys. ``size`` names the column with each group's row count.

    Up to ``max_broadcast`` groups are broadcast, which avoids shuffling the rows. With more groups, only hot keys with
    over ``1 / max_broadcast`` of the rows are broadcast; there can be at most ``max_broadcast`` of them. The remaining
    keys are not skewed and use a sort-merge join.
    """
    aliases = {key: f"_group_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    aggregates = aggregates.withColumnsRenamed(aliases)
    collected = collect_if_small(aggregates, max_broadcast, MAX_BROADCAST_GROUP_BYTES)
    if collected is not None:
        return df.join(
            F.broadcast(df.sparkSession.createDataFrame(collected)), join_condition
        ).drop(*aliases.values())

    aggregates = materialize(aggregates, "groups")
    hot_groups = F.broadcast(
        aggregates.where(
            F.col(size) > aggregates.agg(F.sum(size)).first()[0] / max_broadcast
        )
    )
    non_skewed = df.join(hot_groups, join_condition, "left_anti").join(
        aggregates.hint("merge"), join_condition
    )
    return (
        df.join(hot_groups, join_condition)
        .unionByName(non_skewed)
        .drop(*aliases.values())
    )
