SELECT * FROM incoming_payments
