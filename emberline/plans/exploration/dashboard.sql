SELECT 'risk' AS panel, position, nivel_risco AS label, n::DOUBLE AS value FROM {{counts_by_risk}}
UNION ALL
SELECT 'metrics', list_position(['Accuracy', 'Precision', 'Recall', 'F1-Score'], metric),
       replace(metric, '-Score', ''), value
FROM {{metric_scorecard}}
UNION ALL
SELECT 'season', position, estacao, n FROM {{counts_by_season}}
