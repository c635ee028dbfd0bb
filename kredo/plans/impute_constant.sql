SELECT TransactionId, coalesce(ProviderId, 'MISSING') AS ProviderId, coalesce(ProductId, 'MISSING') AS ProductId, coalesce(ProductCategory, 'MISSING') AS ProductCategory, coalesce(ChannelId, 'MISSING') AS ChannelId, coalesce(CurrencyCode, 'MISSING') AS CurrencyCode, coalesce(CAST(PricingStrategy AS VARCHAR), 'MISSING') AS PricingStrategy, coalesce(CAST(CountryCode AS VARCHAR), 'MISSING') AS CountryCode
FROM payments
