WITH long AS (SELECT 'ProviderId' AS feature, coalesce(CAST(ProviderId AS VARCHAR), 'MISSING') AS category, is_high_risk AS y FROM q_labelled_customer_features
  UNION ALL SELECT 'ProductCategory' AS feature, coalesce(CAST(ProductCategory AS VARCHAR), 'MISSING') AS category, is_high_risk AS y FROM q_labelled_customer_features
  UNION ALL SELECT 'ChannelId' AS feature, coalesce(CAST(ChannelId AS VARCHAR), 'MISSING') AS category, is_high_risk AS y FROM q_labelled_customer_features
  UNION ALL SELECT 'PricingStrategy' AS feature, coalesce(CAST(PricingStrategy AS VARCHAR), 'MISSING') AS category, is_high_risk AS y FROM q_labelled_customer_features
  UNION ALL SELECT 'CurrencyCode' AS feature, coalesce(CAST(CurrencyCode AS VARCHAR), 'MISSING') AS category, is_high_risk AS y FROM q_labelled_customer_features
  UNION ALL SELECT 'CountryCode' AS feature, coalesce(CAST(CountryCode AS VARCHAR), 'MISSING') AS category, is_high_risk AS y FROM q_labelled_customer_features),
counts AS (SELECT feature, category, count(*) FILTER (WHERE y = 1) AS bad, count(*) FILTER (WHERE y = 0) AS good
           FROM long WHERE y IS NOT NULL GROUP BY ALL),
shares AS (SELECT *, (bad + 0.5) / (sum(bad) OVER (PARTITION BY feature) + 0.5) AS p_bad,
                 (good + 0.5) / (sum(good) OVER (PARTITION BY feature) + 0.5) AS p_good FROM counts),
iv AS (SELECT feature, sum((p_good - p_bad) * ln(p_good / p_bad)) AS iv, count(*) AS n_categories FROM shares GROUP BY feature)
SELECT feature, iv, n_categories, CAST(row_number() OVER (ORDER BY iv DESC, feature) AS INT) AS rank FROM iv
