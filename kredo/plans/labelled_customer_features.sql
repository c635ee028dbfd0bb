SELECT f.*, l.is_high_risk
FROM q_rfm_customer_features f JOIN q_load_risk_labels l USING (CustomerId)
