SELECT CustomerId, is_high_risk, labelled_at FROM risk_labels
WHERE is_high_risk IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY CustomerId ORDER BY labelled_at DESC, is_high_risk DESC) = 1
