WITH f AS (SELECT * FROM q_rfm_customer_features),
long AS (SELECT CustomerId, 'ProviderId' AS col, ProviderId AS v FROM f
  UNION ALL SELECT CustomerId, 'ProductCategory' AS col, ProductCategory AS v FROM f
  UNION ALL SELECT CustomerId, 'ChannelId' AS col, ChannelId AS v FROM f
  UNION ALL SELECT CustomerId, 'PricingStrategy' AS col, PricingStrategy AS v FROM f
  UNION ALL SELECT CustomerId, 'CurrencyCode' AS col, CurrencyCode AS v FROM f
  UNION ALL SELECT CustomerId, 'CountryCode' AS col, CountryCode AS v FROM f),
vocab AS (SELECT col, v, row_number() OVER (PARTITION BY col ORDER BY v NULLS LAST) AS r FROM (SELECT DISTINCT col, v FROM long))
SELECT l.CustomerId, vocab.col || '_' || coalesce(vocab.v, 'nan') AS feature,
       CASE WHEN l.v IS NOT DISTINCT FROM vocab.v THEN 1.0 ELSE 0.0 END AS value
FROM long l JOIN vocab ON l.col = vocab.col WHERE vocab.r > 1
