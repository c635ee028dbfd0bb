SELECT column_name, CAST(n AS BIGINT) AS n_missing FROM (
  SELECT column_name, (SELECT count(*) FROM transactions) - non_null AS n
  FROM q_profile_columns
) WHERE n > 0
