"""Classification metrics for any table of ``actual`` and ``predicted`` labels, whether from a model or a person.

Rows missing either label are excluded, and 0/0 is treated as 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    struct,
)

from emberline.functions.arithmetic import safe_divide
from emberline.operators.cleaning import drop_incomplete_rows
from emberline.operators.encoding import label_dictionary
from emberline.operators.ordering import add_running_totals
from emberline.runtime.scratch import checkpoint
from emberline.schema import TOLERANCE

LABEL_COLUMNS = ("actual", "predicted")
CLASS_METRICS = ("precision", "recall", "f1")
METRICS = ("accuracy", *CLASS_METRICS)
QUALITY_THRESHOLD = 0.8


def _confusion_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return (
        drop_incomplete_rows(scored, LABEL_COLUMNS)
        .groupBy(*by, *LABEL_COLUMNS)
        .agg(count("*").alias("n"))
    )


def _per_class_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall, F1, ``support`` and true positives (``hits``) per group and class ``name``."""
    stacked_counts = _confusion_counts(scored, by).selectExpr(
        *by,
        "stack(2, actual, n, 0L, if(actual = predicted, n, 0L), predicted, 0L, n, 0L)"
        " AS (name, support, calls, hits)",
    )
    support, n_predicted, true_positives = map(F.sum, ("support", "calls", "hits"))
    return stacked_counts.groupBy(*by, "name").agg(
        safe_divide(true_positives, n_predicted).alias("precision"),
        safe_divide(true_positives, support).alias("recall"),
        safe_divide(2 * true_positives, support + n_predicted).alias("f1"),
        support.alias("support"),
        true_positives.alias("hits"),
    )


def _weighted_average(measure: str) -> Column:
    return safe_divide(expr(f"sum({measure} * support)"), F.sum("support")).alias(
        measure
    )


def _accuracy() -> Column:
    return safe_divide(F.sum("hits"), F.sum("support"))


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Return the count ``n`` for every pair of classes seen in either label column, including zeros.

    Manually entered labels can have any cardinality, so the cells come from a distributed range, not a single task.
    """
    counts = checkpoint(_confusion_counts(scored))
    classes = label_dictionary(
        counts.selectExpr("explode(array(actual, predicted)) AS name"), ["name"]
    )
    n_classes = classes.count()
    cells = scored.sparkSession.range(n_classes * n_classes)
    for label, code_expr in zip(
        LABEL_COLUMNS, (f"id div {n_classes}", f"id % {n_classes}")
    ):
        label_lookup = classes.selectExpr("code", f"value AS {label}")
        cells = cells.withColumn("code", expr(code_expr)).join(label_lookup, "code")
    return (
        counts.union(cells.selectExpr(*LABEL_COLUMNS, "0L"))
        .groupBy(*LABEL_COLUMNS)
        .agg(F.sum("n").alias("n"))
    )


def weighted_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, accuracy and support-weighted precision, recall and F1, per group or overall."""
    return (
        _per_class_metrics(scored, by)
        .groupBy(*by)
        .agg(
            expr("coalesce(sum(support), 0) AS n"),
            _accuracy().alias("accuracy"),
            *map(_weighted_average, CLASS_METRICS),
        )
    )


def classification_report(scored: DataFrame) -> DataFrame:
    """Return one row per class, plus summary rows for accuracy and the macro and weighted averages."""
    class_metrics = _per_class_metrics(scored)
    null_metric = lit(None).cast("double")
    summary_metrics = {
        "accuracy": [null_metric, null_metric, _accuracy()],
        "macro avg": list(map(avg, CLASS_METRICS)),
        "weighted avg": list(map(_weighted_average, CLASS_METRICS)),
    }
    summary_rows = array(
        *(
            struct(
                lit(name).alias("name"),
                *(value.alias(metric) for value, metric in zip(values, CLASS_METRICS)),
            )
            for name, values in summary_metrics.items()
        )
    )
    summary_df = class_metrics.agg(
        summary_rows.alias("lines"), F.sum("support").alias("total")
    ).filter("total > 0")
    return class_metrics.selectExpr(
        "'class' AS kind", "name", *CLASS_METRICS, "support"
    ).union(summary_df.selectExpr("'summary'", "inline(lines)", "total"))


def meets_bar(value: Column, bar: float = QUALITY_THRESHOLD) -> Column:
    """Check whether a metric meets the threshold ``bar``, within floating-point tolerance."""
    return value >= bar - TOLERANCE


def metric_scorecard(metrics: DataFrame, bar: float = QUALITY_THRESHOLD) -> DataFrame:
    """Unpivot the :func:`weighted_metrics` row into four rows and check each against the threshold ``bar``."""
    display_names = ["Accuracy", "Precision", "Recall", "F1-Score"]
    scorecard = metrics.select(
        explode(map_from_arrays(lit(display_names), array(*METRICS))).alias(
            "metric", "value"
        )
    )
    return scorecard.withColumn("meets_bar", meets_bar(col("value"), bar))


def threshold_sweep(df: DataFrame, score_column: str, is_positive: Column) -> DataFrame:
    """Compute precision, recall and F1 of the rule ``score >= threshold``, using each distinct score as a threshold."""
    counts_by_score = (
        drop_incomplete_rows(df, [score_column])
        .groupBy(col(score_column).alias("threshold"))
        .agg(count_if(is_positive).alias("yes"), count_if(~is_positive).alias("no"))
    )
    confusion_counts = add_running_totals(
        counts_by_score, "threshold", ["yes", "no"]
    ).selectExpr(
        "threshold",
        "yes_total - yes_so_far + yes AS tp",
        "no_total - no_so_far + no AS fp",
        "yes_so_far - yes AS fn",
    )
    return confusion_counts.withColumns(
        {
            "precision": safe_divide("tp", expr("tp + fp")),
            "recall": safe_divide("tp", expr("tp + fn")),
            "f1": safe_divide(expr("2 * tp"), expr("2 * tp + fp + fn")),
        }
    )
