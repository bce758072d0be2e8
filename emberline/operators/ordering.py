"""Running totals over a whole table, without a single-partition window."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, get, spark_partition_id

from emberline.runtime.frames import collect_bounded, create_local_df
from emberline.runtime.scratch import checkpoint


def add_running_totals(
    df: DataFrame, order_by: str, weights: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``<weight>_so_far`` and ``<weight>_total`` for integer weight columns, sorted ascending by ``order_by``.

    ``by`` must be low-cardinality and non-null, and ``order_by`` must be unique within each group. The table
    is range-partitioned evenly. Each partition computes its own running sum and adds the total of the preceding
    partitions, so a group of any size is distributed across the cluster. Range boundaries are sampled, so the
    partitioned data is checkpointed to ensure that a retried task sees the same partitions.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*by, order_by).withColumn("_range", spark_partition_id())
    )
    keys = [*by, "_range"]
    partition_sums = partitioned_df.groupBy(*keys).agg(
        array(*map(F.sum, weights)).alias("_before")
    )

    totals: dict[tuple, list[int]] = defaultdict(lambda: [0] * len(weights))
    partition_offsets = []
    for *group, partition_id, subtotals in sorted(
        collect_bounded(partition_sums, "ranges")
    ):
        offsets = totals[tuple(group)]
        partition_offsets.append((tuple(group), partition_id, offsets))
        totals[tuple(group)] = [
            offset + subtotal for offset, subtotal in zip(offsets, subtotals)
        ]
    offsets_df = create_local_df(
        df.sparkSession,
        [
            (*group, partition_id, offsets, totals[group])
            for group, partition_id, offsets in partition_offsets
        ],
        partition_sums.withColumn("_total", col("_before")).schema,
    )

    running_window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total_columns = {}
    for index, weight in enumerate(weights):
        total_columns[f"{weight}_so_far"] = F.sum(weight).over(running_window) + get(
            "_before", index
        )
        total_columns[f"{weight}_total"] = get("_total", index)
    return (
        partitioned_df.join(broadcast(offsets_df), keys)
        .withColumns(total_columns)
        .select(*df.columns, *total_columns)
    )
