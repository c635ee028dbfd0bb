WITH snap AS (SELECT max(TransactionStartTime) + INTERVAL 1 DAY AS s FROM payments)
SELECT CustomerId, max(TransactionStartTime) AS last_time,
       CAST(floor((epoch_us((SELECT s FROM snap)) - epoch_us(max(TransactionStartTime))) / 86400000000) AS BIGINT) AS Recency,
       count(*) AS Frequency,
       CAST(coalesce(sum(Value), 0) AS DOUBLE) AS Monetary
FROM payments WHERE CustomerId IS NOT NULL
GROUP BY CustomerId
