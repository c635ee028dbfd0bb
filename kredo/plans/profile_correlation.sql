WITH t AS (
  SELECT CAST(CountryCode AS DOUBLE) AS CountryCode, CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS Amount,
         CASE WHEN isnan(Value) THEN NULL ELSE Value END AS Value,
         CAST(PricingStrategy AS DOUBLE) AS PricingStrategy, CAST(FraudResult AS DOUBLE) AS FraudResult
  FROM transactions
),
long AS (
  SELECT row_number() OVER () AS rid, * FROM t
),
u AS (
  UNPIVOT long ON CountryCode, Amount, Value, PricingStrategy, FraudResult INTO NAME column_name VALUE x
)
SELECT a.column_name AS col_a, b.column_name AS col_b,
       CASE WHEN count(*) < 2 OR regr_sxx(a.x, b.x) = 0 OR regr_syy(a.x, b.x) = 0 THEN NULL
            ELSE regr_sxy(a.x, b.x) / sqrt(regr_sxx(a.x, b.x) * regr_syy(a.x, b.x)) END AS r,
       count(*) AS n_pairs
FROM u a JOIN u b USING (rid)
GROUP BY ALL
