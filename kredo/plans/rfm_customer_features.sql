SELECT b.*, r.Recency, m.ProviderId, m.ProductCategory, m.ChannelId, m.PricingStrategy,
       m.CurrencyCode, m.CountryCode
FROM q_customer_behaviour_stats b
JOIN q_customer_recency r USING (CustomerId)
JOIN q_customer_modes m USING (CustomerId)
