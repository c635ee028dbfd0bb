-- payments from: q_merge_incoming_transactions
SELECT * FROM q_rfm_customer_features
