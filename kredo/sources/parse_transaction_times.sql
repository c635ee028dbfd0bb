SELECT TransactionId, BatchId, TransactionStartTime AS time_text, start_time,
       start_time IS NOT NULL AS is_valid
FROM (SELECT *, CASE WHEN regexp_full_match(TransactionStartTime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                     THEN try_strptime(TransactionStartTime, '%Y-%m-%dT%H:%M:%SZ') END AS start_time
      FROM transactions)
