SELECT a.name AS actual, p.name AS predicted, count(call_id) AS n
FROM {{call_classes}} AS a CROSS JOIN {{call_classes}} AS p
LEFT JOIN {{judged_calls}} AS c ON c.actual = a.name AND c.predicted = p.name
GROUP BY a.name, p.name
