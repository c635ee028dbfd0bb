WITH firsts AS (
  SELECT min(ProviderId) AS p, min(ProductCategory) AS g, min(ChannelId) AS h, min(PricingStrategy) AS s,
         min(CurrencyCode) AS u, min(CountryCode) AS c
  FROM q_customer_modes)
SELECT b.*, list_filter([
         CASE WHEN ProviderId <> p THEN 'ProviderId_' || ProviderId END,
         CASE WHEN ProductCategory <> g THEN 'ProductCategory_' || ProductCategory END,
         CASE WHEN ChannelId <> h THEN 'ChannelId_' || ChannelId END,
         CASE WHEN PricingStrategy <> s THEN 'PricingStrategy_' || PricingStrategy END,
         CASE WHEN CurrencyCode <> u THEN 'CurrencyCode_' || CurrencyCode END,
         CASE WHEN CountryCode <> c THEN 'CountryCode_' || CountryCode END], lambda x: x IS NOT NULL) AS indicators
FROM q_basic_customer_features b JOIN q_customer_modes m USING (CustomerId), firsts
