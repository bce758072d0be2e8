SELECT name, count(*) FILTER (actual = name) AS support, count(*) FILTER (actual = predicted) AS hits,
       hits / greatest(count(*) FILTER (predicted = name), 1) AS precision,
       hits / greatest(support, 1) AS recall,
       if(hits = 0, 0, 2 * precision * recall / (precision + recall)) AS f1
FROM {{call_classes}} JOIN {{judged_calls}} ON name IN (actual, predicted) GROUP BY name
