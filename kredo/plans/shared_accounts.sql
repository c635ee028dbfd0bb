SELECT AccountId, count(DISTINCT CustomerId) AS n_customers, count(*) AS n_payments
FROM payments WHERE AccountId IS NOT NULL AND CustomerId IS NOT NULL
GROUP BY AccountId HAVING count(DISTINCT CustomerId) > 1
