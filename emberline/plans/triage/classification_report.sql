WITH classes AS {{class_measures}}
SELECT * FROM (
    SELECT 'class' AS kind, name, precision, recall, f1, support FROM classes
    UNION ALL
    SELECT 'summary', 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT FROM classes
    UNION ALL
    SELECT 'summary', 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM classes
    UNION ALL
    SELECT 'summary', 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
           sum(f1 * support) / sum(support), sum(support)::BIGINT
    FROM classes
) WHERE support IS NOT NULL
