WITH cells AS (SELECT *, unnest(range(1, len(names) + 1)) AS i FROM {{export_fields}}),
counted AS (
    SELECT file_id, i::INT AS position, names[i] AS column_name,
           count(*) FILTER (status = 'record' AND texts[i] IS NULL) AS n_null,
           count(numbers[i]) FILTER (status = 'record') AS n_number,
           count(texts[i]) FILTER (status = 'record' AND numbers[i] IS NULL) AS n_text
    FROM cells GROUP BY ALL
)
SELECT file_id, position, column_name, if(n_text > 0, 'text', 'numeric') AS kind, n_null, n_number, n_text
FROM counted
