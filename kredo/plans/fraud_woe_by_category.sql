WITH long AS (SELECT 'ProviderId' AS feature, coalesce(CAST(ProviderId AS VARCHAR), 'MISSING') AS category, FraudResult AS y FROM payments WHERE FraudResult IS NOT NULL
  UNION ALL SELECT 'ProductCategory' AS feature, coalesce(CAST(ProductCategory AS VARCHAR), 'MISSING') AS category, FraudResult AS y FROM payments WHERE FraudResult IS NOT NULL
  UNION ALL SELECT 'ChannelId' AS feature, coalesce(CAST(ChannelId AS VARCHAR), 'MISSING') AS category, FraudResult AS y FROM payments WHERE FraudResult IS NOT NULL
  UNION ALL SELECT 'PricingStrategy' AS feature, coalesce(CAST(PricingStrategy AS VARCHAR), 'MISSING') AS category, FraudResult AS y FROM payments WHERE FraudResult IS NOT NULL),
counts AS (SELECT feature, category, count(*) FILTER (WHERE y = 1) AS bad, count(*) FILTER (WHERE y = 0) AS good
           FROM long WHERE y IS NOT NULL GROUP BY ALL),
shares AS (SELECT *, (bad + 0.5) / (sum(bad) OVER (PARTITION BY feature) + 0.5) AS p_bad,
                 (good + 0.5) / (sum(good) OVER (PARTITION BY feature) + 0.5) AS p_good FROM counts)
SELECT feature, category, bad, good, ln(p_good / p_bad) AS woe FROM shares
