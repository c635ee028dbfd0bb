WITH raw AS (
  SELECT a.CustomerId, a.total_amount, a.avg_amount, CAST(a.transaction_count AS DOUBLE) AS transaction_count,
         a.std_amount, CAST(l.trans_hour AS DOUBLE) AS trans_hour, CAST(l.trans_day AS DOUBLE) AS trans_day,
         CAST(l.trans_month AS DOUBLE) AS trans_month, CAST(l.trans_year AS DOUBLE) AS trans_year
  FROM q_customer_amount_stats a JOIN q_latest_transaction_per_customer l USING (CustomerId)
),
means AS (
  SELECT coalesce(avg(total_amount), 0) AS m1, coalesce(avg(avg_amount), 0) AS m2,
         coalesce(avg(transaction_count), 0) AS m3, coalesce(avg(std_amount), 0) AS m4,
         coalesce(avg(trans_hour), 0) AS m5, coalesce(avg(trans_day), 0) AS m6,
         coalesce(avg(trans_month), 0) AS m7, coalesce(avg(trans_year), 0) AS m8
  FROM raw
)
SELECT CustomerId, coalesce(total_amount, m1) AS total_amount, coalesce(avg_amount, m2) AS avg_amount,
       coalesce(transaction_count, m3) AS transaction_count, coalesce(std_amount, m4) AS std_amount,
       coalesce(trans_hour, m5) AS trans_hour, coalesce(trans_day, m6) AS trans_day,
       coalesce(trans_month, m7) AS trans_month, coalesce(trans_year, m8) AS trans_year
FROM raw, means
