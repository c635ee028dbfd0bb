WITH modes AS (
(SELECT 'ProviderId' AS col, ProviderId AS v FROM payments WHERE ProviderId IS NOT NULL GROUP BY ProviderId ORDER BY count(*) DESC, ProviderId LIMIT 1)
  UNION ALL (SELECT 'ProductId' AS col, ProductId AS v FROM payments WHERE ProductId IS NOT NULL GROUP BY ProductId ORDER BY count(*) DESC, ProductId LIMIT 1)
  UNION ALL (SELECT 'ProductCategory' AS col, ProductCategory AS v FROM payments WHERE ProductCategory IS NOT NULL GROUP BY ProductCategory ORDER BY count(*) DESC, ProductCategory LIMIT 1)
  UNION ALL (SELECT 'ChannelId' AS col, ChannelId AS v FROM payments WHERE ChannelId IS NOT NULL GROUP BY ChannelId ORDER BY count(*) DESC, ChannelId LIMIT 1)
  UNION ALL (SELECT 'CurrencyCode' AS col, CurrencyCode AS v FROM payments WHERE CurrencyCode IS NOT NULL GROUP BY CurrencyCode ORDER BY count(*) DESC, CurrencyCode LIMIT 1)
)
SELECT TransactionId, coalesce(ProviderId, (SELECT v FROM modes WHERE col = 'ProviderId')) AS ProviderId, coalesce(ProductId, (SELECT v FROM modes WHERE col = 'ProductId')) AS ProductId, coalesce(ProductCategory, (SELECT v FROM modes WHERE col = 'ProductCategory')) AS ProductCategory, coalesce(ChannelId, (SELECT v FROM modes WHERE col = 'ChannelId')) AS ChannelId, coalesce(CurrencyCode, (SELECT v FROM modes WHERE col = 'CurrencyCode')) AS CurrencyCode
FROM payments
