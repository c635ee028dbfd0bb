WITH f AS (SELECT * FROM q_rfm_customer_features),
med AS (SELECT coalesce(quantile_cont(Value_sum, 0.5), 0) AS md_Value_sum, coalesce(quantile_cont(Value_mean, 0.5), 0) AS md_Value_mean, coalesce(quantile_cont(Value_std, 0.5), 0) AS md_Value_std, coalesce(quantile_cont(Value_max, 0.5), 0) AS md_Value_max, coalesce(quantile_cont(TransactionHour_mean, 0.5), 0) AS md_TransactionHour_mean, coalesce(quantile_cont(TransactionHour_std, 0.5), 0) AS md_TransactionHour_std, coalesce(quantile_cont(TransactionHour_max, 0.5), 0) AS md_TransactionHour_max, coalesce(quantile_cont(TransactionDay_mean, 0.5), 0) AS md_TransactionDay_mean, coalesce(quantile_cont(TransactionDay_max, 0.5), 0) AS md_TransactionDay_max, coalesce(quantile_cont(Frequency, 0.5), 0) AS md_Frequency, coalesce(quantile_cont(Recency, 0.5), 0) AS md_Recency FROM f),
filled AS (SELECT f.*, CAST(coalesce(Value_sum, md_Value_sum) AS DOUBLE) AS z_Value_sum, CAST(coalesce(Value_mean, md_Value_mean) AS DOUBLE) AS z_Value_mean, CAST(coalesce(Value_std, md_Value_std) AS DOUBLE) AS z_Value_std, CAST(coalesce(Value_max, md_Value_max) AS DOUBLE) AS z_Value_max, CAST(coalesce(TransactionHour_mean, md_TransactionHour_mean) AS DOUBLE) AS z_TransactionHour_mean, CAST(coalesce(TransactionHour_std, md_TransactionHour_std) AS DOUBLE) AS z_TransactionHour_std, CAST(coalesce(TransactionHour_max, md_TransactionHour_max) AS DOUBLE) AS z_TransactionHour_max, CAST(coalesce(TransactionDay_mean, md_TransactionDay_mean) AS DOUBLE) AS z_TransactionDay_mean, CAST(coalesce(TransactionDay_max, md_TransactionDay_max) AS DOUBLE) AS z_TransactionDay_max, CAST(coalesce(Frequency, md_Frequency) AS DOUBLE) AS z_Frequency, CAST(coalesce(Recency, md_Recency) AS DOUBLE) AS z_Recency FROM f, med),
st AS (SELECT avg(z_Value_sum) AS mu_Value_sum, CASE WHEN coalesce(stddev_pop(z_Value_sum), 0) = 0 THEN 1 ELSE stddev_pop(z_Value_sum) END AS sd_Value_sum, avg(z_Value_mean) AS mu_Value_mean, CASE WHEN coalesce(stddev_pop(z_Value_mean), 0) = 0 THEN 1 ELSE stddev_pop(z_Value_mean) END AS sd_Value_mean, avg(z_Value_std) AS mu_Value_std, CASE WHEN coalesce(stddev_pop(z_Value_std), 0) = 0 THEN 1 ELSE stddev_pop(z_Value_std) END AS sd_Value_std, avg(z_Value_max) AS mu_Value_max, CASE WHEN coalesce(stddev_pop(z_Value_max), 0) = 0 THEN 1 ELSE stddev_pop(z_Value_max) END AS sd_Value_max, avg(z_TransactionHour_mean) AS mu_TransactionHour_mean, CASE WHEN coalesce(stddev_pop(z_TransactionHour_mean), 0) = 0 THEN 1 ELSE stddev_pop(z_TransactionHour_mean) END AS sd_TransactionHour_mean, avg(z_TransactionHour_std) AS mu_TransactionHour_std, CASE WHEN coalesce(stddev_pop(z_TransactionHour_std), 0) = 0 THEN 1 ELSE stddev_pop(z_TransactionHour_std) END AS sd_TransactionHour_std, avg(z_TransactionHour_max) AS mu_TransactionHour_max, CASE WHEN coalesce(stddev_pop(z_TransactionHour_max), 0) = 0 THEN 1 ELSE stddev_pop(z_TransactionHour_max) END AS sd_TransactionHour_max, avg(z_TransactionDay_mean) AS mu_TransactionDay_mean, CASE WHEN coalesce(stddev_pop(z_TransactionDay_mean), 0) = 0 THEN 1 ELSE stddev_pop(z_TransactionDay_mean) END AS sd_TransactionDay_mean, avg(z_TransactionDay_max) AS mu_TransactionDay_max, CASE WHEN coalesce(stddev_pop(z_TransactionDay_max), 0) = 0 THEN 1 ELSE stddev_pop(z_TransactionDay_max) END AS sd_TransactionDay_max, avg(z_Frequency) AS mu_Frequency, CASE WHEN coalesce(stddev_pop(z_Frequency), 0) = 0 THEN 1 ELSE stddev_pop(z_Frequency) END AS sd_Frequency, avg(z_Recency) AS mu_Recency, CASE WHEN coalesce(stddev_pop(z_Recency), 0) = 0 THEN 1 ELSE stddev_pop(z_Recency) END AS sd_Recency FROM filled)
SELECT CustomerId, (z_Value_sum - mu_Value_sum) / sd_Value_sum AS Value_sum, (z_Value_mean - mu_Value_mean) / sd_Value_mean AS Value_mean, (z_Value_std - mu_Value_std) / sd_Value_std AS Value_std, (z_Value_max - mu_Value_max) / sd_Value_max AS Value_max, (z_TransactionHour_mean - mu_TransactionHour_mean) / sd_TransactionHour_mean AS TransactionHour_mean, (z_TransactionHour_std - mu_TransactionHour_std) / sd_TransactionHour_std AS TransactionHour_std, (z_TransactionHour_max - mu_TransactionHour_max) / sd_TransactionHour_max AS TransactionHour_max, (z_TransactionDay_mean - mu_TransactionDay_mean) / sd_TransactionDay_mean AS TransactionDay_mean, (z_TransactionDay_max - mu_TransactionDay_max) / sd_TransactionDay_max AS TransactionDay_max, (z_Frequency - mu_Frequency) / sd_Frequency AS Frequency, (z_Recency - mu_Recency) / sd_Recency AS Recency, ProviderId, ProductCategory, ChannelId, PricingStrategy, CurrencyCode, CountryCode
FROM filled, st
