SELECT CustomerId,
       CASE WHEN CAST(('0x' || substr(md5('42:' || CustomerId), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.2
            THEN 'test' ELSE 'train' END AS split
FROM q_labelled_customer_features
