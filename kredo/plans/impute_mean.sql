WITH f AS (SELECT * FROM q_rfm_customer_features),
m AS (SELECT coalesce(avg(Value_sum), 0) AS m_Value_sum, coalesce(avg(Value_mean), 0) AS m_Value_mean, coalesce(avg(Value_std), 0) AS m_Value_std, coalesce(avg(Value_max), 0) AS m_Value_max, coalesce(avg(TransactionHour_mean), 0) AS m_TransactionHour_mean, coalesce(avg(TransactionHour_std), 0) AS m_TransactionHour_std, coalesce(avg(TransactionHour_max), 0) AS m_TransactionHour_max, coalesce(avg(TransactionDay_mean), 0) AS m_TransactionDay_mean, coalesce(avg(TransactionDay_max), 0) AS m_TransactionDay_max, coalesce(avg(Frequency), 0) AS m_Frequency, coalesce(avg(Recency), 0) AS m_Recency FROM f)
SELECT CustomerId, CAST(coalesce(Value_sum, m_Value_sum) AS DOUBLE) AS Value_sum, CAST(coalesce(Value_mean, m_Value_mean) AS DOUBLE) AS Value_mean, CAST(coalesce(Value_std, m_Value_std) AS DOUBLE) AS Value_std, CAST(coalesce(Value_max, m_Value_max) AS DOUBLE) AS Value_max, CAST(coalesce(TransactionHour_mean, m_TransactionHour_mean) AS DOUBLE) AS TransactionHour_mean, CAST(coalesce(TransactionHour_std, m_TransactionHour_std) AS DOUBLE) AS TransactionHour_std, CAST(coalesce(TransactionHour_max, m_TransactionHour_max) AS DOUBLE) AS TransactionHour_max, CAST(coalesce(TransactionDay_mean, m_TransactionDay_mean) AS DOUBLE) AS TransactionDay_mean, CAST(coalesce(TransactionDay_max, m_TransactionDay_max) AS DOUBLE) AS TransactionDay_max, CAST(coalesce(Frequency, m_Frequency) AS DOUBLE) AS Frequency, CAST(coalesce(Recency, m_Recency) AS DOUBLE) AS Recency, ProviderId, ProductCategory, ChannelId, PricingStrategy, CurrencyCode, CountryCode
FROM f, m
