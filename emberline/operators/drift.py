"""Data drift between new detections and the archive used to fit the scaling ranges and models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from emberline.operators.frequencies import melt
from emberline.operators.ordering import add_running_totals
from emberline.runtime.frames import reindex_by_labels
from emberline.schema import SCALED_COLUMNS

SIDES = ("archive", "feed")


def drift_report(
    archive: DataFrame, feed: DataFrame, columns: Sequence[str] = SCALED_COLUMNS
) -> DataFrame:
    """Return per-column counts, means, the number of feed values outside the archive's range, and ``max_gap``.

    ``max_gap`` is the exact two-sample Kolmogorov-Smirnov statistic: the maximum difference between the
    two empirical CDFs. ``max_gap`` and ``n_outside`` are null unless both datasets have values for the column.
    """
    combined_df = archive.selectExpr(*columns, "1 AS archive", "0 AS feed").union(
        feed.selectExpr(*columns, "0", "1")
    )
    values = melt(combined_df, columns, keep=SIDES).filter("value IS NOT NULL")
    counts = values.groupBy("column_name", "value").agg(
        *(F.sum(side).alias(side) for side in SIDES)
    )

    is_out_of_range = "archive = 0 AND archive_so_far IN (0, archive_total)"
    cdf_diff = "abs(try_divide(archive_so_far, archive_total) - try_divide(feed_so_far, feed_total))"
    drift_metrics = (
        add_running_totals(counts, "value", SIDES, by=["column_name"])
        .groupBy("column_name")
        .agg(
            *(expr(f"sum({side}) AS n_{side}") for side in SIDES),
            *(
                expr(f"try_divide(sum(value * {side}), sum({side})) AS mean_{side}")
                for side in SIDES
            ),
            expr(
                f"sum(if({is_out_of_range}, feed, 0)) FILTER (WHERE least(archive_total, feed_total) > 0) AS n_outside"
            ),
            expr(f"max({cdf_diff}) AS max_gap"),
        )
    )
    return reindex_by_labels(drift_metrics, column_name=columns).fillna(
        0, ["n_archive", "n_feed"]
    )
