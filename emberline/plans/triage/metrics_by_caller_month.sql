WITH per_call AS (
    SELECT c.caller, c.month_start, (c.actual = c.predicted)::INT AS is_right,
           count(*) FILTER (o.actual = c.actual AND o.predicted = c.actual) AS hits,
           hits / greatest(count(*) FILTER (o.predicted = c.actual), 1) AS p,
           hits / count(*) FILTER (o.actual = c.actual) AS r
    FROM {{judged_calls}} AS c
    JOIN {{judged_calls}} AS o ON c.caller IS NOT DISTINCT FROM o.caller AND c.month_start = o.month_start
    GROUP BY c.call_id, c.caller, c.month_start, c.actual, c.predicted
)
SELECT caller, month_start, count(*) AS n, avg(is_right) AS accuracy, avg(p) AS precision, avg(r) AS recall,
       avg(if(hits = 0, 0, 2 * p * r / (p + r))) AS f1
FROM per_call GROUP BY caller, month_start
