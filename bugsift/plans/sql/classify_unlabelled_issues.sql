WITH
--@prepared_corpus unlabelled_rows
, names AS (SELECT 'all' AS model),
trains AS (SELECT 'all' AS model, rid FROM prepared WHERE batch <> 'unlabelled'),
tests AS (SELECT 'all' AS model, rid FROM prepared WHERE batch = 'unlabelled'),
--@model_scores
SELECT issue_key, summary, 1 / (1 + exp(-margin)) AS probability1, prediction FROM scored
