-- Most frequent value per customer and column, ties to the smallest value
-- (numeric order for the two integer columns), 'MISSING' when all are null.
WITH long AS (
  SELECT CustomerId, 'ProviderId' AS col, ProviderId AS v, NULL::BIGINT AS iv FROM payments
  UNION ALL SELECT CustomerId, 'ProductCategory', ProductCategory, NULL FROM payments
  UNION ALL SELECT CustomerId, 'ChannelId', ChannelId, NULL FROM payments
  UNION ALL SELECT CustomerId, 'PricingStrategy', CAST(PricingStrategy AS VARCHAR), PricingStrategy FROM payments
  UNION ALL SELECT CustomerId, 'CurrencyCode', CurrencyCode, NULL FROM payments
  UNION ALL SELECT CustomerId, 'CountryCode', CAST(CountryCode AS VARCHAR), CountryCode FROM payments
),
counted AS (
  SELECT CustomerId, col, v, iv, count(*) AS n FROM long
  WHERE CustomerId IS NOT NULL AND v IS NOT NULL GROUP BY ALL
),
top AS (
  SELECT * FROM counted
  QUALIFY row_number() OVER (PARTITION BY CustomerId, col ORDER BY n DESC, iv, v) = 1
),
customers AS (SELECT DISTINCT CustomerId FROM payments WHERE CustomerId IS NOT NULL)
SELECT c.CustomerId,
       coalesce(max(v) FILTER (WHERE col = 'ProviderId'), 'MISSING') AS ProviderId,
       coalesce(max(v) FILTER (WHERE col = 'ProductCategory'), 'MISSING') AS ProductCategory,
       coalesce(max(v) FILTER (WHERE col = 'ChannelId'), 'MISSING') AS ChannelId,
       coalesce(max(v) FILTER (WHERE col = 'PricingStrategy'), 'MISSING') AS PricingStrategy,
       coalesce(max(v) FILTER (WHERE col = 'CurrencyCode'), 'MISSING') AS CurrencyCode,
       coalesce(max(v) FILTER (WHERE col = 'CountryCode'), 'MISSING') AS CountryCode
FROM customers c LEFT JOIN top t ON c.CustomerId = t.CustomerId
GROUP BY c.CustomerId
