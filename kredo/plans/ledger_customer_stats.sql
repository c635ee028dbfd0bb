SELECT CustomerId,
       CAST(coalesce(sum(TransactionAmount), 0) AS DOUBLE) AS total_transaction_amount,
       avg(TransactionAmount) AS avg_transaction_amount,
       count(TransactionAmount) AS transaction_count,
       stddev_samp(TransactionAmount) AS std_transaction_amount
FROM (SELECT DISTINCT * FROM ledger) WHERE CustomerId IS NOT NULL
GROUP BY CustomerId
