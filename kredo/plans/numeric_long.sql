-- The five numeric payment columns as (column_name, x), NaN made NULL.
SELECT 'CountryCode' AS column_name, CAST(CountryCode AS DOUBLE) AS x FROM transactions
UNION ALL SELECT 'Amount', CASE WHEN isnan(Amount) THEN NULL ELSE Amount END FROM transactions
UNION ALL SELECT 'Value', CASE WHEN isnan(Value) THEN NULL ELSE Value END FROM transactions
UNION ALL SELECT 'PricingStrategy', CAST(PricingStrategy AS DOUBLE) FROM transactions
UNION ALL SELECT 'FraudResult', CAST(FraudResult AS DOUBLE) FROM transactions
