SELECT CAST(TransactionStartTime AS DATE) AS day, ProductCategory, count(*) AS n_payments,
       CAST(coalesce(sum(Value), 0) AS DOUBLE) AS total_value,
       count(*) FILTER (WHERE FraudResult = 1) AS n_fraud
FROM payments WHERE TransactionStartTime IS NOT NULL
GROUP BY ALL
