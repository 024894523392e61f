SELECT CAST(count(*) AS BIGINT) AS n_rows, 36 AS n_columns FROM clean
