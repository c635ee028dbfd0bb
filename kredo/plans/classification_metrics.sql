WITH f AS (SELECT * FROM q_labelled_customer_features WHERE Recency IS NOT NULL),
s AS (SELECT CAST(Recency AS DOUBLE) / (SELECT max(Recency) FROM f) AS score, is_high_risk AS y FROM f),
c AS (SELECT count(*) AS n,
             count(*) FILTER (WHERE score >= 0.5 AND y = 1) AS tp, count(*) FILTER (WHERE score >= 0.5 AND y = 0) AS fp,
             count(*) FILTER (WHERE score < 0.5 AND y = 0) AS tn, count(*) FILTER (WHERE score < 0.5 AND y = 1) AS fn
      FROM s),
auc AS (
  SELECT CASE WHEN sum(y) > 0 AND sum(1 - y) > 0 THEN
           (SELECT sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END)
            FROM s a, s b WHERE a.y = 1 AND b.y = 0) / (sum(y) * sum(1 - y)) END AS roc_auc
  FROM s
)
SELECT n, CAST(tp + tn AS DOUBLE) / nullif(n, 0) AS accuracy,
       CAST(tp AS DOUBLE) / nullif(tp + fp, 0) AS precision,
       CAST(tp AS DOUBLE) / nullif(tp + fn, 0) AS recall,
       2.0 * tp / nullif(2 * tp + fp + fn, 0) AS f1,
       roc_auc
FROM c, auc
