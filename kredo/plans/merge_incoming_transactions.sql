-- Both deliveries together, cleaned as one: the first delivery of each payment.
WITH both_raw AS (SELECT * FROM transactions UNION ALL SELECT * FROM transactions_incoming)
SELECT TransactionId, BatchId, AccountId, SubscriptionId, CustomerId, CurrencyCode, CountryCode,
       ProviderId, ProductId, ProductCategory, ChannelId,
       CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS Amount,
       CASE WHEN isnan(Value) THEN NULL ELSE Value END AS Value,
       CASE WHEN regexp_full_match(TransactionStartTime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
            THEN try_strptime(TransactionStartTime, '%Y-%m-%dT%H:%M:%SZ') END AS TransactionStartTime,
       PricingStrategy, FraudResult
FROM both_raw
QUALIFY row_number() OVER (PARTITION BY TransactionId
                           ORDER BY TRY_CAST(substr(BatchId, 9) AS HUGEINT) NULLS LAST, BatchId,
                                    CustomerId, TransactionStartTime, Value, Amount, ProviderId, ProductCategory,
                                    ChannelId, PricingStrategy, CurrencyCode, CountryCode, ProductId, FraudResult,
                                    AccountId, SubscriptionId) = 1
