WITH r AS (
  SELECT column_name, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM q_numeric_long WHERE x IS NOT NULL GROUP BY column_name
),
grid AS (
  SELECT column_name, CAST(b AS INT) AS bin, lo + (b - 1) * ((hi - lo) / 30) AS lower,
         lo + b * ((hi - lo) / 30) AS upper, lo, (hi - lo) / 30 AS w
  FROM r, range(1, 31) AS t(b)
),
binned AS (
  SELECT n.column_name, least(CAST(floor((x - lo) / ((hi - lo) / 30)) AS INT) + 1, 30) AS bin, count(*) AS n
  FROM q_numeric_long n JOIN r USING (column_name) WHERE x IS NOT NULL GROUP BY ALL
)
SELECT g.column_name, g.bin, g.lower, g.upper, CAST(coalesce(b.n, 0) AS BIGINT) AS n
FROM grid g LEFT JOIN binned b USING (column_name, bin)
