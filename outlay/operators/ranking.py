"""Ranking and top-N operators that avoid shuffling an entire group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outlay.workspace import Materializer, checkpointed


def ascending(*columns: Column | str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def descending(value: Column | str, *ties: str) -> list[Column]:
    """Return sort expressions for ``value`` descending, then ``ties`` ascending, all nulls last."""
    return [F.desc_nulls_last(value), *ascending(*ties)]


def top_n(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows with a leading ``position``. The limit runs before the window."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")


def top_n_per_group(
    df: DataFrame, within: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with their ``position``.

    Spark keeps ``n`` rows per group and task before the shuffle, for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, so large groups do not cause skew.
    """
    position = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column],
    within: Sequence[str] = (),
    keep: Materializer = checkpointed,
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``.

    This is a distributed ``row_number`` for a few groups of any size. One range sort spreads each
    group across partitions, and a position is the row number within a partition plus the group's
    row count in preceding partitions. ``within`` must be low-cardinality and non-null, like year
    and function. ``keep`` materializes the sorted rows.
    """
    sorted_df = _range_partition_and_sort(df, order_by, within, keep)
    partition_counts = sorted_df.groupBy("_slice", *within).agg(
        F.count("*").alias("_count"), F.min("_row").alias("_first_row")
    )
    return (
        _with_partition_offsets(sorted_df, partition_counts, within)
        .withColumn("position", F.expr("_earlier + _row - _first_row + 1"))
        .select(*df.columns, "position", "group_size")
    )


def with_running_count(
    df: DataFrame,
    flag_column: str,
    order_by: Sequence[Column],
    within: Sequence[str] = (),
    keep: Materializer = checkpointed,
) -> DataFrame:
    """Add running (``count_so_far``) and total (``group_count``) counts of flagged rows per group.

    The running count includes the current row. Partitioning and the constraints on ``within`` are
    the same as in ``with_row_number``.
    """
    sorted_df = _range_partition_and_sort(df, order_by, within, keep)
    partition_counts = sorted_df.groupBy("_slice", *within).agg(
        F.count_if(flag_column).alias("_count")
    )
    local_count = F.count_if(flag_column).over(
        Window.partitionBy("_slice", *within).orderBy("_row")
    )
    return _with_partition_offsets(sorted_df, partition_counts, within).select(
        *df.columns,
        (F.col("_earlier") + local_count).alias("count_so_far"),
        F.col("group_size").alias("group_count"),
    )


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column], within: Sequence[str], keep: Materializer
) -> DataFrame:
    """Sort the rows and materialize them with their partition and row IDs.

    Range boundaries are sampled, so the IDs could otherwise change on recomputation.
    """
    id_columns = {
        "_slice": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    return keep(df.orderBy(*within, *order_by).withColumns(id_columns))


def _with_partition_offsets(
    df: DataFrame, partition_counts: DataFrame, within: Sequence[str]
) -> DataFrame:
    group_window = Window.partitionBy(*within)
    offsets = partition_counts.withColumns(
        {
            "_earlier": F.sum("_count").over(group_window.orderBy("_slice"))
            - F.col("_count"),
            "group_size": F.sum("_count").over(group_window),
        }
    )
    # Safe to broadcast: sorted groups are contiguous, so there are fewer offsets than
    # partitions plus groups.
    return df.join(F.broadcast(offsets), ["_slice", *within])
