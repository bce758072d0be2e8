SELECT metric, coalesce(score, 0) AS value, value >= 0.8 - 1e-9 AS meets_bar
FROM (
    SELECT unnest(['Accuracy', 'Precision', 'Recall', 'F1-Score']) AS metric,
           unnest([sum(hits), sum(precision * support), sum(recall * support), sum(f1 * support)]) / sum(support)
               AS score
    FROM {{class_measures}}
)
