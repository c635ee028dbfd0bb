WITH long AS (
  UNPIVOT (SELECT TransactionId, BatchId, AccountId, SubscriptionId, CustomerId, CurrencyCode, ProviderId,
                  ProductId, ProductCategory, ChannelId, TransactionStartTime FROM transactions)
  ON COLUMNS(*) INTO NAME column_name VALUE value
),
counted AS (SELECT column_name, value, count(*) AS count FROM long GROUP BY ALL)
SELECT column_name, CAST(rank AS INT) AS rank, value, count FROM (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS rank FROM counted
) WHERE rank <= 10
