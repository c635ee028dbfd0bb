SELECT TransactionId,
       CAST(hour(TransactionStartTime) AS INT) AS trans_hour,
       CAST(day(TransactionStartTime) AS INT) AS trans_day,
       CAST(month(TransactionStartTime) AS INT) AS trans_month,
       CAST(year(TransactionStartTime) AS INT) AS trans_year
FROM payments
