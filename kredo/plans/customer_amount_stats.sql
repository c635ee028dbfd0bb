SELECT CustomerId,
       CAST(coalesce(sum(Amount), 0) AS DOUBLE) AS total_amount,
       avg(Amount) AS avg_amount,
       count(Amount) AS transaction_count,
       stddev_samp(Amount) AS std_amount
FROM payments WHERE CustomerId IS NOT NULL
GROUP BY CustomerId
