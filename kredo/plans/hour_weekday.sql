SELECT TransactionId,
       CAST(hour(TransactionStartTime) AS INT) AS TransactionHour,
       CAST(isodow(TransactionStartTime) - 1 AS INT) AS TransactionDay
FROM payments
