"""Stage 2: compute summary statistics and the source table for each exploratory chart."""

from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from emberline.jobs.run_folder import RunFolder
from emberline.operators import counts, distributions, sampling
from emberline.operators.frequencies import frequencies, melt
from emberline.runtime.frames import get_existing_columns
from emberline.runtime.scratch import cached
from emberline.schema import RISK_COLUMN, SENSOR_READINGS, SUMMARY_READINGS


@dataclass(frozen=True)
class ChartSpec:
    """Definition of a chart table. Requires all columns in ``needs``, or ``at_least`` that many of them if set.

    ``key`` lists the key columns of an aggregated table and is None for row-level detections. If ``counted`` is
    true, the chart is built from the shared frequency table, which the stage computes once.
    """

    build: Callable[..., DataFrame]
    needs: Sequence[str]
    key: Sequence[str] | None
    at_least: int | None = None
    counted: bool = False

    def fits(self, prepared_df: DataFrame) -> bool:
        return len(get_existing_columns(prepared_df, self.needs)) >= (
            self.at_least or len(self.needs)
        )


CHARTS = {
    "summary_stats": ChartSpec(
        distributions.summary_stats, SUMMARY_READINGS, ["column_name"], 1, counted=True
    ),
    "counts_by_month": ChartSpec(counts.counts_by_month, ["mes"], ["mes"]),
    "brightness_histogram": ChartSpec(
        distributions.histogram, ["brightness"], ["bin"], counted=True
    ),
    "brightness_density": ChartSpec(
        distributions.kernel_density, ["brightness"], ["i"], counted=True
    ),
    "correlation_matrix": ChartSpec(
        distributions.correlation_matrix,
        SENSOR_READINGS,
        ["col_a", "col_b"],
        at_least=2,
    ),
    "frp_box_stats": ChartSpec(
        distributions.box_stats, ["frp", RISK_COLUMN], [RISK_COLUMN], counted=True
    ),
    "frp_box_outliers": ChartSpec(
        distributions.box_outliers, ["frp", RISK_COLUMN], None, counted=True
    ),
    "frp_upper_quantile": ChartSpec(
        distributions.upper_quantile, ["frp"], [], counted=True
    ),
    "counts_by_season": ChartSpec(counts.counts_by_season, ["estacao"], ["estacao"]),
    "monthly_series": ChartSpec(counts.monthly_series, ["acq_date"], ["month_start"]),
    "map_points": ChartSpec(sampling.map_points, ["latitude", "longitude"], None),
}


def _cache_shared_counts(
    prepared_df: DataFrame,
) -> AbstractContextManager[DataFrame | None]:
    """Return a context manager that caches the frequency table of sensor readings by risk level."""
    reading_cols = get_existing_columns(prepared_df, SUMMARY_READINGS)
    return (
        cached(
            frequencies(
                prepared_df,
                reading_cols,
                get_existing_columns(prepared_df, [RISK_COLUMN]),
            )
        )
        if reading_cols
        else nullcontext()
    )


def explore(run: RunFolder) -> dict[str, DataFrame]:
    """Write each chart table whose required columns exist. Report the rest as skipped and truncate their stale output."""
    with run.stage("explore"):
        prepared_df = run.read_prepared()
        with _cache_shared_counts(prepared_df) as frequencies_df:
            tables = run.publish(
                "explore",
                {
                    name: partial(
                        chart.build,
                        prepared_df,
                        **({"counted": frequencies_df} if chart.counted else {}),
                    )
                    for name, chart in CHARTS.items()
                    if chart.fits(prepared_df)
                },
            )
        skipped = sorted(CHARTS.keys() - tables.keys())
        for name in skipped:
            run.clear("explore", name)
        run.report("explore", written=list(tables), skipped=skipped)
        return tables


def _unpivot_metrics(chart_name: str, df: DataFrame) -> DataFrame:
    key_cols = CHARTS[chart_name].key
    if key_cols is None:
        key_cols, df = [], df.selectExpr("count(*) AS n")
    item_expr = (
        f"concat_ws('/', {', '.join(f'string({column})' for column in key_cols)})"
        if key_cols
        else "'all'"
    )
    measure_cols = [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in key_cols
    ]
    unpivoted_df = melt(
        df.selectExpr(f"{item_expr} AS item", *measure_cols),
        measure_cols,
        keep=["item"],
    )
    return unpivoted_df.selectExpr(
        f"'{chart_name}' AS result", "item", "column_name AS measure", "value"
    )


def collect_chart_metrics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the chart tables' numeric values into ``(result, item, measure, value)`` rows for comparing runs.

    Row-level tables contribute only their row count.
    """
    return reduce(
        DataFrame.union, (_unpivot_metrics(name, df) for name, df in tables.items())
    )
