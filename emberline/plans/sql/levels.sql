SELECT * FROM (VALUES ('Baixo', 1), ('Médio', 2), ('Alto', 3)) AS t(nivel_risco, position)
