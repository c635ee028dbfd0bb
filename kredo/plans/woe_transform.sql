SELECT CustomerId, Value_sum, Value_mean, Value_std, Value_max, TransactionHour_mean, TransactionHour_std, TransactionHour_max, TransactionDay_mean, TransactionDay_max, Frequency, Recency,
       coalesce((SELECT woe FROM q_woe_fit w WHERE w.feature = 'ProviderId' AND w.category = coalesce(CAST(f.ProviderId AS VARCHAR), 'MISSING')), (SELECT median(woe) FROM q_woe_fit WHERE feature = 'ProviderId')) AS ProviderId_WOE,
       coalesce((SELECT woe FROM q_woe_fit w WHERE w.feature = 'ProductCategory' AND w.category = coalesce(CAST(f.ProductCategory AS VARCHAR), 'MISSING')), (SELECT median(woe) FROM q_woe_fit WHERE feature = 'ProductCategory')) AS ProductCategory_WOE,
       coalesce((SELECT woe FROM q_woe_fit w WHERE w.feature = 'ChannelId' AND w.category = coalesce(CAST(f.ChannelId AS VARCHAR), 'MISSING')), (SELECT median(woe) FROM q_woe_fit WHERE feature = 'ChannelId')) AS ChannelId_WOE,
       coalesce((SELECT woe FROM q_woe_fit w WHERE w.feature = 'PricingStrategy' AND w.category = coalesce(CAST(f.PricingStrategy AS VARCHAR), 'MISSING')), (SELECT median(woe) FROM q_woe_fit WHERE feature = 'PricingStrategy')) AS PricingStrategy_WOE,
       coalesce((SELECT woe FROM q_woe_fit w WHERE w.feature = 'CurrencyCode' AND w.category = coalesce(CAST(f.CurrencyCode AS VARCHAR), 'MISSING')), (SELECT median(woe) FROM q_woe_fit WHERE feature = 'CurrencyCode')) AS CurrencyCode_WOE,
       coalesce((SELECT woe FROM q_woe_fit w WHERE w.feature = 'CountryCode' AND w.category = coalesce(CAST(f.CountryCode AS VARCHAR), 'MISSING')), (SELECT median(woe) FROM q_woe_fit WHERE feature = 'CountryCode')) AS CountryCode_WOE
FROM q_rfm_customer_features f
