WITH
--@prepared_corpus
, sides AS (
  SELECT rid, CAST(('0x' || substr(md5('1234:' || issue_key), 1, 8)) AS BIGINT) / 4294967296.0 AS u FROM prepared
),
names AS (SELECT CAST(unnest(range(1, 11)) AS INTEGER) AS model),
trains AS (SELECT model, rid FROM names JOIN sides ON u < 0.08 * model AND u < 0.8),
tests AS (SELECT model, rid FROM names JOIN sides ON u >= 0.8),
--@model_scores
,
--@model_metrics
SELECT model AS step, n_train, n_terms, tp, tn, fp, fn, precision, recall, f1, accuracy, auc FROM metrics
