SELECT coalesce(b.CustomerId, r.CustomerId) AS CustomerId,
       b.total_amount, b.avg_amount, b.transaction_count, b.std_amount,
       b.trans_hour, b.trans_day, b.trans_month, b.trans_year,
       r.* EXCLUDE (CustomerId)
FROM q_basic_customer_features b FULL OUTER JOIN q_rfm_customer_features r USING (CustomerId)
