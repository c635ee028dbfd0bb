SELECT CustomerId, TransactionDate, TransactionAmount,
       CAST(hour(TransactionDate) AS INT) AS transaction_hour,
       CAST(day(TransactionDate) AS INT) AS transaction_day,
       CAST(month(TransactionDate) AS INT) AS transaction_month,
       CAST(year(TransactionDate) AS INT) AS transaction_year
FROM ledger
