WITH
--@prepared_corpus
, tests AS (SELECT split_part(issue_key, '-', 1) AS model, rid FROM prepared),
names AS (SELECT DISTINCT model FROM tests),
trains AS (SELECT n.model, t.rid FROM names n JOIN tests t ON t.model <> n.model),
--@model_scores
,
--@model_metrics
SELECT model AS project, n_train, tp, tn, fp, fn, precision, recall, f1, accuracy, auc FROM metrics
