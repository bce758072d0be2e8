"""Single-scan approximate statistics using fixed-size sketches, for initial exploration of a raw archive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    posexplode,
    struct,
    xxhash64,
)

from emberline.functions.geo import GRID_CELL_COLUMNS, grid_cell, has_coordinates
from emberline.functions.risk import RiskThresholds
from emberline.operators.grids import filter_valid_location_and_date
from emberline.schema import POWER_THRESHOLD_QUANTILES, SCALED_COLUMNS

# A quantile sketch with accuracy a has a rank error of at most n / a.
QUANTILE_ACCURACY = 4000
PROFILE_ACCURACY = 500

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# A frequent-items sketch that tracks m items has a per-item count error below 3.5 n / m.
FREQUENT_ITEMS_ERROR = 3.5

MIN_SKETCH_TASKS = 2000


def _limit_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count by cluster size rather than table size, since one task merges all partial sketches."""
    return df.coalesce(
        max(MIN_SKETCH_TASKS, 2 * df.sparkSession.sparkContext.defaultParallelism)
    )


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str] = SCALED_COLUMNS,
    percentiles: Sequence[int] = (25, 33, 50, 66, 75, 97),
) -> DataFrame:
    """Return the exact non-null count and the estimated ``value`` for each column and percentile."""
    probabilities = lit([percentile / 100 for percentile in percentiles])
    sketches = [
        struct(
            lit(name).alias("column_name"),
            expr(f"count({name}) AS n"),
            percentile_approx(
                expr(f"double({name})"), probabilities, QUANTILE_ACCURACY
            ).alias("found"),
        )
        for name in columns
    ]
    return (
        _limit_partitions(df)
        .agg(array(*sketches).alias("sketches"))
        .selectExpr("inline(sketches)")
        .select("*", posexplode(lit(list(percentiles))).alias("index", "percent"))
        .selectExpr("column_name", "percent", "n", "get(found, index) AS value")
    )


def approx_power_thresholds(df: DataFrame) -> RiskThresholds:
    """Estimate the fire radiative power thresholds for medium and high risk."""
    (thresholds,) = (
        _limit_partitions(df)
        .agg(
            percentile_approx("frp", list(POWER_THRESHOLD_QUANTILES), QUANTILE_ACCURACY)
        )
        .first()
    )
    medium, high = thresholds or (None, None)
    return medium, high


def approx_period_profile(df: DataFrame, cells_per_degree: int = 64) -> DataFrame:
    """Count rows and estimate distinct cells and 97th-percentile power per month, per year and overall ('all')."""
    detections = filter_valid_location_and_date(df).select(
        "ano", "mes", "frp", xxhash64(*grid_cell(cells_per_degree)).alias("cell")
    )
    period_stats = (
        _limit_partitions(detections)
        .rollup("ano", "mes")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count(frp) AS n"),
            hll_sketch_estimate(hll_sketch_agg("cell", DISTINCT_SKETCH_BITS)).alias(
                "n_cells"
            ),
            percentile_approx("frp", 0.97, PROFILE_ACCURACY).alias("frp_p97"),
        )
    )
    period_expr = "if(ano IS NULL, 'all', concat_ws('-', lpad(ano, 4, '0'), lpad(mes, 2, '0'))) AS period"
    return period_stats.selectExpr(period_expr, "n_rows", "n", "n_cells", "frp_p97")


def approx_hot_cells(
    df: DataFrame, cells_per_degree: int = 16, min_fraction: float = 0.001
) -> DataFrame:
    """Find heavy hitters: every cell with at least ``min_fraction`` of the rows, and none with under half of that.

    The sketch is sized to keep its error below a quarter of ``min_fraction``, and cells are reported when their
    estimate reaches three quarters of it. Only the sketches are shuffled.
    """
    max_items_tracked = round(4 * FREQUENT_ITEMS_ERROR / min_fraction)
    top_k = round(2 / min_fraction)
    cells = df.filter(has_coordinates()).select(
        concat_ws(" ", *grid_cell(cells_per_degree)).alias("cell")
    )
    return (
        _limit_partitions(cells)
        .selectExpr(
            f"approx_top_k(cell, {top_k}, {max_items_tracked}) AS busiest",
            "count(*) AS n_total",
        )
        .selectExpr("inline(busiest) AS (cell, n_estimate)", "n_total")
        .filter(col("n_estimate") >= col("n_total") * (0.75 * min_fraction))
        .selectExpr(
            *(
                f"bigint(split_part(cell, ' ', {part})) AS {axis}"
                for part, axis in enumerate(GRID_CELL_COLUMNS, 1)
            ),
            "n_estimate",
            "n_total",
        )
    )
