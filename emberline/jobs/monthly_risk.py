"""Detection counts by month and risk level, updated incrementally from the feed without re-aggregating the archive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct
from pyspark.sql.types import StructType

from emberline.functions.calendar import month_start, parse_date
from emberline.functions.risk import risk_level
from emberline.operators.cleaning import deduplicate, deduplicate_and_drop_id
from emberline.operators.joins import lookup_join
from emberline.operators.versions import (
    VERSION_COLUMNS,
    get_latest_deliveries,
    filter_newer_deliveries,
)
from emberline.runtime.scratch import checkpoint
from emberline.schema import ID_COLUMN, RISK_COLUMN
from emberline.sources.updatable import (
    KeyedTable,
    AggregatedTable,
    partition_by_id_block,
)

GROUP_KEY = ("month_start", RISK_COLUMN)
_GROUP_TYPE = f"struct<month_start: date, {RISK_COLUMN}: string>"
COUNTS_SCHEMA = f"month_start date, {RISK_COLUMN} string, n_before bigint, n_removed bigint, n_added bigint, n_after bigint"
LEDGER_SCHEMA = f"{ID_COLUMN} bigint, received_at timestamp_ntz, delivery_id bigint, now {_GROUP_TYPE}, was {_GROUP_TYPE}"


def _group_key_struct() -> Column:
    month = month_start(parse_date(col("acq_date")))
    level = risk_level(col("brightness"))
    return struct(month.alias("month_start"), level.alias(RISK_COLUMN))


def _compute_count_deltas(moves: DataFrame) -> DataFrame:
    deltas_df = moves.selectExpr(
        "stack(2, was, 1L, 0L, now, 0L, 1L) AS (group, n_removed, n_added)"
    )
    return deltas_df.filter("group.month_start IS NOT NULL").select(
        "group.*", "n_removed", "n_added"
    )


class MonthlyRiskCounts:
    """Baseline archive counts per group, with the cumulative removals and additions from applied feeds.

    A ledger table records, for each detection seen in a feed, its group in the archive (``was``) and its group
    in the latest delivery (``now``). Counts change only when a ledger entry does, and the replaced entry is
    retracted, so replayed, late or retried feeds are never double-counted.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        counts_schema = StructType.fromDDL(COUNTS_SCHEMA)
        ledger_schema = StructType.fromDDL(LEDGER_SCHEMA)
        self.counts = KeyedTable(
            spark, f"{path}/counts", counts_schema, GROUP_KEY, "year(month_start)"
        )
        self.moves = KeyedTable(
            spark,
            f"{path}/moves",
            ledger_schema,
            [ID_COLUMN],
            partition_by_id_block(ID_COLUMN),
        )
        self.flows = AggregatedTable(self.moves, GROUP_KEY, _compute_count_deltas)

    def exists(self) -> bool:
        return self.counts.exists()

    def create(self, archive_df: DataFrame) -> None:
        """Compute baseline counts from the deduplicated detections that have a valid date, and reset the ledger."""
        groups_df = deduplicate_and_drop_id(
            archive_df.select(ID_COLUMN, _group_key_struct().alias("group")).select(
                ID_COLUMN, "group.*"
            )
        )
        baseline_df = (
            groups_df.filter("month_start IS NOT NULL")
            .groupBy(*GROUP_KEY)
            .agg(count("*").alias("n_before"))
        )
        if self.moves.exists():
            self.moves.create(self.moves.read().limit(0))
        self.counts.create(
            baseline_df.selectExpr(
                "*", "0L AS n_removed", "0L AS n_added", "n_before AS n_after"
            )
        )

    def apply(self, feed_df: DataFrame, archive_df: DataFrame) -> None:
        """Update the counts affected by a feed. ``archive_df`` must be the table that was passed to :meth:`create`."""
        latest_df = checkpoint(
            get_latest_deliveries(
                feed_df.select(
                    ID_COLUMN, *VERSION_COLUMNS, _group_key_struct().alias("now")
                )
            )
        )
        newer_df = filter_newer_deliveries(
            latest_df,
            self.moves.matching(latest_df.select(ID_COLUMN)).select(
                ID_COLUMN, *VERSION_COLUMNS
            ),
        )
        # Filter on the feed's id range so the scan can skip most of an archive that is stored in time order.
        candidates_df = archive_df.filter(
            col(ID_COLUMN).between(
                *latest_df.agg(F.min(ID_COLUMN), F.max(ID_COLUMN)).first()
            )
        )
        original_groups_df = lookup_join(
            candidates_df, latest_df.select(ID_COLUMN), [ID_COLUMN]
        ).select(ID_COLUMN, _group_key_struct().alias("was"))
        self.flows.upsert(
            newer_df.join(deduplicate(original_groups_df), ID_COLUMN, "left")
        )

        existing_df = self.counts.read()
        combined_df = existing_df.selectExpr(
            *GROUP_KEY, "n_before", "0L AS n_removed", "0L AS n_added"
        ).union(
            self.flows.totals().selectExpr(*GROUP_KEY, "0L", "n_removed", "n_added")
        )
        totals_df = combined_df.groupBy(*GROUP_KEY).agg(
            *(F.sum(name).alias(name) for name in combined_df.columns[2:])
        )
        changed_df = totals_df.selectExpr(
            "*", "n_before - n_removed + n_added AS n_after"
        ).subtract(existing_df)
        self.counts.upsert(checkpoint(changed_df))

    def read(self) -> DataFrame:
        """Return the counts for groups with at least one archive row or latest delivery."""
        return self.counts.read().filter("n_before > 0 OR n_added > 0")
