SELECT * FROM (VALUES ('Verão', 1), ('Outono', 2), ('Inverno', 3), ('Primavera', 4)) AS t(estacao, position)
