WITH
--@prepared_corpus
, sides AS (
  SELECT rid, batch, CAST(('0x' || substr(md5('1234:' || issue_key), 1, 8)) AS BIGINT) / 4294967296.0 AS u FROM prepared
),
names AS (SELECT unnest(['old', 'complete']) AS model),
trains AS (SELECT model, rid FROM names JOIN sides ON u < 0.8 AND (batch = 'old' OR model = 'complete')),
tests AS (SELECT model, rid FROM names JOIN sides ON u >= 0.8),
--@model_scores
,
--@model_metrics
, alone AS (
  SELECT model, COUNT(*) AS n
  FROM (SELECT rid, min(model) AS model FROM scored WHERE prediction = label GROUP BY rid HAVING COUNT(*) = 1)
  GROUP BY model
),
best AS (SELECT model FROM metrics ORDER BY accuracy DESC, model DESC LIMIT 1)
SELECT m.model AS trained_on, tp, tn, fp, fn, precision, recall, f1, accuracy, auc, COALESCE(a.n, 0) AS only_correct,
       m.model = (SELECT model FROM best) AS chosen
FROM metrics m LEFT JOIN alone a ON a.model = m.model
