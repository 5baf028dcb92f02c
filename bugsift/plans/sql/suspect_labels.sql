WITH
--@prepared_corpus
, folds AS (
  SELECT rid, CAST(floor(3 * (CAST(('0x' || substr(md5('1234:fold:' || issue_key), 1, 8)) AS BIGINT) / 4294967296.0)) AS INTEGER) AS fold
  FROM prepared
),
names AS (SELECT unnest([0, 1, 2]) AS model),
trains AS (SELECT model, rid FROM names JOIN folds ON fold <> model),
tests AS (SELECT fold AS model, rid FROM folds),
--@model_scores
SELECT issue_key, summary, classified, batch, 1 / (1 + exp(-margin)) AS probability1
FROM scored WHERE prediction <> label
