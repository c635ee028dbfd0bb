SELECT CustomerId, max(TransactionStartTime) AS last_time,
       CAST(floor((epoch_us(TIMESTAMP '2025-06-01 00:00:00') - epoch_us(max(TransactionStartTime))) / 86400000000) AS BIGINT) AS Recency
FROM payments
WHERE CustomerId IS NOT NULL AND TransactionStartTime < TIMESTAMP '2025-06-01 00:00:00'
GROUP BY CustomerId
