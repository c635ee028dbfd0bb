SELECT CustomerId,
       CAST(coalesce(sum(Value), 0) AS DOUBLE) AS Value_sum,
       avg(Value) AS Value_mean, stddev_samp(Value) AS Value_std, max(Value) AS Value_max,
       avg(h) AS TransactionHour_mean, stddev_samp(h) AS TransactionHour_std, max(h) AS TransactionHour_max,
       avg(d) AS TransactionDay_mean, max(d) AS TransactionDay_max,
       count(*) AS Frequency
FROM (SELECT *, CAST(hour(TransactionStartTime) AS INT) AS h,
             CAST(isodow(TransactionStartTime) - 1 AS INT) AS d
      FROM payments WHERE CustomerId IS NOT NULL)
GROUP BY CustomerId
