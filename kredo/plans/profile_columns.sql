SELECT * FROM (VALUES
  ('TransactionId', 1, 'string', (SELECT count(TransactionId) FROM transactions)),
  ('BatchId', 2, 'string', (SELECT count(BatchId) FROM transactions)),
  ('AccountId', 3, 'string', (SELECT count(AccountId) FROM transactions)),
  ('SubscriptionId', 4, 'string', (SELECT count(SubscriptionId) FROM transactions)),
  ('CustomerId', 5, 'string', (SELECT count(CustomerId) FROM transactions)),
  ('CurrencyCode', 6, 'string', (SELECT count(CurrencyCode) FROM transactions)),
  ('CountryCode', 7, 'int', (SELECT count(CountryCode) FROM transactions)),
  ('ProviderId', 8, 'string', (SELECT count(ProviderId) FROM transactions)),
  ('ProductId', 9, 'string', (SELECT count(ProductId) FROM transactions)),
  ('ProductCategory', 10, 'string', (SELECT count(ProductCategory) FROM transactions)),
  ('ChannelId', 11, 'string', (SELECT count(ChannelId) FROM transactions)),
  ('Amount', 12, 'double', (SELECT count(*) FILTER (WHERE Amount IS NOT NULL AND NOT isnan(Amount)) FROM transactions)),
  ('Value', 13, 'double', (SELECT count(*) FILTER (WHERE Value IS NOT NULL AND NOT isnan(Value)) FROM transactions)),
  ('TransactionStartTime', 14, 'string', (SELECT count(TransactionStartTime) FROM transactions)),
  ('PricingStrategy', 15, 'int', (SELECT count(PricingStrategy) FROM transactions)),
  ('FraudResult', 16, 'int', (SELECT count(FraudResult) FROM transactions))
) AS t(column_name, position, data_type, non_null)
