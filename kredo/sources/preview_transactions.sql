SELECT * FROM transactions
ORDER BY TRY_CAST(substr(TransactionId, 15) AS HUGEINT) NULLS LAST,
         TRY_CAST(substr(BatchId, 9) AS HUGEINT) NULLS LAST, TransactionId, BatchId
LIMIT 10
