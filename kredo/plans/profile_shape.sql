SELECT count(*) AS n_rows, 16 AS n_columns FROM transactions
