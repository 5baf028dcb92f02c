WITH
--@prepared_corpus
, sided_complete_raw AS (
  SELECT p.*, CASE WHEN CAST(('0x' || substr(md5('1234:' || issue_key), 1, 8)) AS BIGINT) / 4294967296.0 < 0.8
                   THEN 'train' ELSE 'test' END AS split
  FROM prepared p 
)
, doc_terms_complete_raw AS (
  SELECT rid, split, term, COUNT(*) AS tf
  FROM (SELECT rid, split, unnest(words_stem) AS term FROM sided_complete_raw)
  GROUP BY rid, split, term
)
, stats_complete_raw AS (
  SELECT term, COUNT(*) AS doc_freq, SUM(tf) AS term_count
  FROM doc_terms_complete_raw WHERE split = 'train' GROUP BY term
)
, vocab_complete_raw AS (
  SELECT term, CAST(row_number() OVER (ORDER BY term_count DESC, term) - 1 AS INTEGER) AS term_index,
         term_count, doc_freq
  FROM stats_complete_raw WHERE doc_freq >= 2
  QUALIFY term_index < 262144
)
, features_complete_raw AS (
  SELECT d.rid, s.split, s.issue_key, s.label, d.term, v.term_index, d.tf,
         d.tf * 1.0 / SUM(d.tf) OVER (PARTITION BY d.rid) AS tf_norm
  FROM doc_terms_complete_raw d JOIN vocab_complete_raw v ON v.term = d.term JOIN sided_complete_raw s ON s.rid = d.rid
)
, nb_docs_complete_raw AS (
  SELECT l.label, COUNT(s.rid) AS n
  FROM (VALUES (0), (1)) l(label) LEFT JOIN sided_complete_raw s ON s.label = l.label AND s.split = 'train'
  GROUP BY l.label
)
, nb_counts_complete_raw AS (
  SELECT label, term_index, SUM(tf) AS n FROM features_complete_raw WHERE split = 'train' GROUP BY label, term_index
)
, nb_grid_complete_raw AS (
  SELECT term, term_index, 0 AS label FROM vocab_complete_raw UNION ALL SELECT term, term_index, 1 FROM vocab_complete_raw
)
, nb_totals_complete_raw AS (
  SELECT g.label, SUM(COALESCE(c.n, 0)) AS t
  FROM nb_grid_complete_raw g LEFT JOIN nb_counts_complete_raw c ON c.label = g.label AND c.term_index = g.term_index
  GROUP BY g.label
)
, model_complete_raw AS (
  SELECT g.label, g.term, g.term_index,
         ln(d.n + 1.0) - ln((SELECT SUM(n) FROM nb_docs_complete_raw) + 2.0) AS log_prior,
         ln(COALESCE(c.n, 0) + 1.0) - ln(t.t + (SELECT COUNT(*) FROM vocab_complete_raw)) AS log_theta
  FROM nb_grid_complete_raw g
  LEFT JOIN nb_counts_complete_raw c ON c.label = g.label AND c.term_index = g.term_index
  JOIN nb_totals_complete_raw t ON t.label = g.label
  JOIN nb_docs_complete_raw d ON d.label = g.label
)
, scores_complete_raw AS (
  SELECT s.rid, s.issue_key, s.label,
         (SELECT log_prior FROM model_complete_raw WHERE label = 0 LIMIT 1)
           + COALESCE(SUM(f.tf * m0.log_theta), 0) AS score0,
         (SELECT log_prior FROM model_complete_raw WHERE label = 1 LIMIT 1)
           + COALESCE(SUM(f.tf * m1.log_theta), 0) AS score1
  FROM sided_complete_raw s
  LEFT JOIN features_complete_raw f ON f.rid = s.rid
  LEFT JOIN model_complete_raw m0 ON m0.term_index = f.term_index AND m0.label = 0
  LEFT JOIN model_complete_raw m1 ON m1.term_index = f.term_index AND m1.label = 1
  WHERE s.split = 'test'
  GROUP BY s.rid, s.issue_key, s.label
)
, predictions_complete_raw AS (
  SELECT *, 1.0 / (1.0 + exp(score0 - score1)) AS probability1,
         CASE WHEN score1 > score0 THEN 1 ELSE 0 END AS prediction
  FROM scores_complete_raw
)
, levels_auc_complete_raw AS (
  SELECT round(score1, 9) AS s, COUNT(*) FILTER (WHERE label = 1) AS pos,
         COUNT(*) FILTER (WHERE label <> 1) AS neg
  FROM predictions_complete_raw GROUP BY 1
)
, area_auc_complete_raw AS (
  SELECT SUM(pos * (COALESCE(below, 0) + neg / 2.0)) AS pairs, SUM(pos) AS p, SUM(neg) AS n
  FROM (SELECT *, SUM(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below
        FROM levels_auc_complete_raw)
)
, counts_complete_raw AS (
  SELECT COUNT(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         COUNT(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         COUNT(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         COUNT(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
  FROM predictions_complete_raw
)
, ratios_complete_raw AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp * 1.0 / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp * 1.0 / (tp + fn) END AS recall,
         CASE WHEN tp + tn + fp + fn = 0 THEN 0.0 ELSE (tp + tn) * 1.0 / (tp + tn + fp + fn) END AS accuracy
  FROM counts_complete_raw
)
, sided_complete_l1 AS (
  SELECT p.*, CASE WHEN CAST(('0x' || substr(md5('1234:' || issue_key), 1, 8)) AS BIGINT) / 4294967296.0 < 0.8
                   THEN 'train' ELSE 'test' END AS split
  FROM prepared p 
)
, doc_terms_complete_l1 AS (
  SELECT rid, split, term, COUNT(*) AS tf
  FROM (SELECT rid, split, unnest(words_stem) AS term FROM sided_complete_l1)
  GROUP BY rid, split, term
)
, stats_complete_l1 AS (
  SELECT term, COUNT(*) AS doc_freq, SUM(tf) AS term_count
  FROM doc_terms_complete_l1 WHERE split = 'train' GROUP BY term
)
, vocab_complete_l1 AS (
  SELECT term, CAST(row_number() OVER (ORDER BY term_count DESC, term) - 1 AS INTEGER) AS term_index,
         term_count, doc_freq
  FROM stats_complete_l1 WHERE doc_freq >= 2
  QUALIFY term_index < 262144
)
, features_complete_l1 AS (
  SELECT d.rid, s.split, s.issue_key, s.label, d.term, v.term_index, d.tf,
         d.tf * 1.0 / SUM(d.tf) OVER (PARTITION BY d.rid) AS tf_norm
  FROM doc_terms_complete_l1 d JOIN vocab_complete_l1 v ON v.term = d.term JOIN sided_complete_l1 s ON s.rid = d.rid
)
, nb_docs_complete_l1 AS (
  SELECT l.label, COUNT(s.rid) AS n
  FROM (VALUES (0), (1)) l(label) LEFT JOIN sided_complete_l1 s ON s.label = l.label AND s.split = 'train'
  GROUP BY l.label
)
, nb_counts_complete_l1 AS (
  SELECT label, term_index, SUM(tf_norm) AS n FROM features_complete_l1 WHERE split = 'train' GROUP BY label, term_index
)
, nb_grid_complete_l1 AS (
  SELECT term, term_index, 0 AS label FROM vocab_complete_l1 UNION ALL SELECT term, term_index, 1 FROM vocab_complete_l1
)
, nb_totals_complete_l1 AS (
  SELECT g.label, SUM(COALESCE(c.n, 0)) AS t
  FROM nb_grid_complete_l1 g LEFT JOIN nb_counts_complete_l1 c ON c.label = g.label AND c.term_index = g.term_index
  GROUP BY g.label
)
, model_complete_l1 AS (
  SELECT g.label, g.term, g.term_index,
         ln(d.n + 1.0) - ln((SELECT SUM(n) FROM nb_docs_complete_l1) + 2.0) AS log_prior,
         ln(COALESCE(c.n, 0) + 1.0) - ln(t.t + (SELECT COUNT(*) FROM vocab_complete_l1)) AS log_theta
  FROM nb_grid_complete_l1 g
  LEFT JOIN nb_counts_complete_l1 c ON c.label = g.label AND c.term_index = g.term_index
  JOIN nb_totals_complete_l1 t ON t.label = g.label
  JOIN nb_docs_complete_l1 d ON d.label = g.label
)
, scores_complete_l1 AS (
  SELECT s.rid, s.issue_key, s.label,
         (SELECT log_prior FROM model_complete_l1 WHERE label = 0 LIMIT 1)
           + COALESCE(SUM(f.tf_norm * m0.log_theta), 0) AS score0,
         (SELECT log_prior FROM model_complete_l1 WHERE label = 1 LIMIT 1)
           + COALESCE(SUM(f.tf_norm * m1.log_theta), 0) AS score1
  FROM sided_complete_l1 s
  LEFT JOIN features_complete_l1 f ON f.rid = s.rid
  LEFT JOIN model_complete_l1 m0 ON m0.term_index = f.term_index AND m0.label = 0
  LEFT JOIN model_complete_l1 m1 ON m1.term_index = f.term_index AND m1.label = 1
  WHERE s.split = 'test'
  GROUP BY s.rid, s.issue_key, s.label
)
, predictions_complete_l1 AS (
  SELECT *, 1.0 / (1.0 + exp(score0 - score1)) AS probability1,
         CASE WHEN score1 > score0 THEN 1 ELSE 0 END AS prediction
  FROM scores_complete_l1
)
, levels_auc_complete_l1 AS (
  SELECT round(score1, 9) AS s, COUNT(*) FILTER (WHERE label = 1) AS pos,
         COUNT(*) FILTER (WHERE label <> 1) AS neg
  FROM predictions_complete_l1 GROUP BY 1
)
, area_auc_complete_l1 AS (
  SELECT SUM(pos * (COALESCE(below, 0) + neg / 2.0)) AS pairs, SUM(pos) AS p, SUM(neg) AS n
  FROM (SELECT *, SUM(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below
        FROM levels_auc_complete_l1)
)
, counts_complete_l1 AS (
  SELECT COUNT(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         COUNT(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         COUNT(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         COUNT(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
  FROM predictions_complete_l1
)
, ratios_complete_l1 AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp * 1.0 / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp * 1.0 / (tp + fn) END AS recall,
         CASE WHEN tp + tn + fp + fn = 0 THEN 0.0 ELSE (tp + tn) * 1.0 / (tp + tn + fp + fn) END AS accuracy
  FROM counts_complete_l1
)
, sided_old_raw AS (
  SELECT p.*, CASE WHEN CAST(('0x' || substr(md5('4567:' || issue_key), 1, 8)) AS BIGINT) / 4294967296.0 < 0.8
                   THEN 'train' ELSE 'test' END AS split
  FROM prepared p WHERE batch = 'old'
)
, doc_terms_old_raw AS (
  SELECT rid, split, term, COUNT(*) AS tf
  FROM (SELECT rid, split, unnest(words_stem) AS term FROM sided_old_raw)
  GROUP BY rid, split, term
)
, stats_old_raw AS (
  SELECT term, COUNT(*) AS doc_freq, SUM(tf) AS term_count
  FROM doc_terms_old_raw WHERE split = 'train' GROUP BY term
)
, vocab_old_raw AS (
  SELECT term, CAST(row_number() OVER (ORDER BY term_count DESC, term) - 1 AS INTEGER) AS term_index,
         term_count, doc_freq
  FROM stats_old_raw WHERE doc_freq >= 2
  QUALIFY term_index < 262144
)
, features_old_raw AS (
  SELECT d.rid, s.split, s.issue_key, s.label, d.term, v.term_index, d.tf,
         d.tf * 1.0 / SUM(d.tf) OVER (PARTITION BY d.rid) AS tf_norm
  FROM doc_terms_old_raw d JOIN vocab_old_raw v ON v.term = d.term JOIN sided_old_raw s ON s.rid = d.rid
)
, nb_docs_old_raw AS (
  SELECT l.label, COUNT(s.rid) AS n
  FROM (VALUES (0), (1)) l(label) LEFT JOIN sided_old_raw s ON s.label = l.label AND s.split = 'train'
  GROUP BY l.label
)
, nb_counts_old_raw AS (
  SELECT label, term_index, SUM(tf) AS n FROM features_old_raw WHERE split = 'train' GROUP BY label, term_index
)
, nb_grid_old_raw AS (
  SELECT term, term_index, 0 AS label FROM vocab_old_raw UNION ALL SELECT term, term_index, 1 FROM vocab_old_raw
)
, nb_totals_old_raw AS (
  SELECT g.label, SUM(COALESCE(c.n, 0)) AS t
  FROM nb_grid_old_raw g LEFT JOIN nb_counts_old_raw c ON c.label = g.label AND c.term_index = g.term_index
  GROUP BY g.label
)
, model_old_raw AS (
  SELECT g.label, g.term, g.term_index,
         ln(d.n + 1.0) - ln((SELECT SUM(n) FROM nb_docs_old_raw) + 2.0) AS log_prior,
         ln(COALESCE(c.n, 0) + 1.0) - ln(t.t + (SELECT COUNT(*) FROM vocab_old_raw)) AS log_theta
  FROM nb_grid_old_raw g
  LEFT JOIN nb_counts_old_raw c ON c.label = g.label AND c.term_index = g.term_index
  JOIN nb_totals_old_raw t ON t.label = g.label
  JOIN nb_docs_old_raw d ON d.label = g.label
)
, scores_old_raw AS (
  SELECT s.rid, s.issue_key, s.label,
         (SELECT log_prior FROM model_old_raw WHERE label = 0 LIMIT 1)
           + COALESCE(SUM(f.tf * m0.log_theta), 0) AS score0,
         (SELECT log_prior FROM model_old_raw WHERE label = 1 LIMIT 1)
           + COALESCE(SUM(f.tf * m1.log_theta), 0) AS score1
  FROM sided_old_raw s
  LEFT JOIN features_old_raw f ON f.rid = s.rid
  LEFT JOIN model_old_raw m0 ON m0.term_index = f.term_index AND m0.label = 0
  LEFT JOIN model_old_raw m1 ON m1.term_index = f.term_index AND m1.label = 1
  WHERE s.split = 'test'
  GROUP BY s.rid, s.issue_key, s.label
)
, predictions_old_raw AS (
  SELECT *, 1.0 / (1.0 + exp(score0 - score1)) AS probability1,
         CASE WHEN score1 > score0 THEN 1 ELSE 0 END AS prediction
  FROM scores_old_raw
)
, levels_auc_old_raw AS (
  SELECT round(score1, 9) AS s, COUNT(*) FILTER (WHERE label = 1) AS pos,
         COUNT(*) FILTER (WHERE label <> 1) AS neg
  FROM predictions_old_raw GROUP BY 1
)
, area_auc_old_raw AS (
  SELECT SUM(pos * (COALESCE(below, 0) + neg / 2.0)) AS pairs, SUM(pos) AS p, SUM(neg) AS n
  FROM (SELECT *, SUM(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below
        FROM levels_auc_old_raw)
)
, counts_old_raw AS (
  SELECT COUNT(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         COUNT(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         COUNT(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         COUNT(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
  FROM predictions_old_raw
)
, ratios_old_raw AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp * 1.0 / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp * 1.0 / (tp + fn) END AS recall,
         CASE WHEN tp + tn + fp + fn = 0 THEN 0.0 ELSE (tp + tn) * 1.0 / (tp + tn + fp + fn) END AS accuracy
  FROM counts_old_raw
)
, sided_old_l1 AS (
  SELECT p.*, CASE WHEN CAST(('0x' || substr(md5('4567:' || issue_key), 1, 8)) AS BIGINT) / 4294967296.0 < 0.8
                   THEN 'train' ELSE 'test' END AS split
  FROM prepared p WHERE batch = 'old'
)
, doc_terms_old_l1 AS (
  SELECT rid, split, term, COUNT(*) AS tf
  FROM (SELECT rid, split, unnest(words_stem) AS term FROM sided_old_l1)
  GROUP BY rid, split, term
)
, stats_old_l1 AS (
  SELECT term, COUNT(*) AS doc_freq, SUM(tf) AS term_count
  FROM doc_terms_old_l1 WHERE split = 'train' GROUP BY term
)
, vocab_old_l1 AS (
  SELECT term, CAST(row_number() OVER (ORDER BY term_count DESC, term) - 1 AS INTEGER) AS term_index,
         term_count, doc_freq
  FROM stats_old_l1 WHERE doc_freq >= 2
  QUALIFY term_index < 262144
)
, features_old_l1 AS (
  SELECT d.rid, s.split, s.issue_key, s.label, d.term, v.term_index, d.tf,
         d.tf * 1.0 / SUM(d.tf) OVER (PARTITION BY d.rid) AS tf_norm
  FROM doc_terms_old_l1 d JOIN vocab_old_l1 v ON v.term = d.term JOIN sided_old_l1 s ON s.rid = d.rid
)
, nb_docs_old_l1 AS (
  SELECT l.label, COUNT(s.rid) AS n
  FROM (VALUES (0), (1)) l(label) LEFT JOIN sided_old_l1 s ON s.label = l.label AND s.split = 'train'
  GROUP BY l.label
)
, nb_counts_old_l1 AS (
  SELECT label, term_index, SUM(tf_norm) AS n FROM features_old_l1 WHERE split = 'train' GROUP BY label, term_index
)
, nb_grid_old_l1 AS (
  SELECT term, term_index, 0 AS label FROM vocab_old_l1 UNION ALL SELECT term, term_index, 1 FROM vocab_old_l1
)
, nb_totals_old_l1 AS (
  SELECT g.label, SUM(COALESCE(c.n, 0)) AS t
  FROM nb_grid_old_l1 g LEFT JOIN nb_counts_old_l1 c ON c.label = g.label AND c.term_index = g.term_index
  GROUP BY g.label
)
, model_old_l1 AS (
  SELECT g.label, g.term, g.term_index,
         ln(d.n + 1.0) - ln((SELECT SUM(n) FROM nb_docs_old_l1) + 2.0) AS log_prior,
         ln(COALESCE(c.n, 0) + 1.0) - ln(t.t + (SELECT COUNT(*) FROM vocab_old_l1)) AS log_theta
  FROM nb_grid_old_l1 g
  LEFT JOIN nb_counts_old_l1 c ON c.label = g.label AND c.term_index = g.term_index
  JOIN nb_totals_old_l1 t ON t.label = g.label
  JOIN nb_docs_old_l1 d ON d.label = g.label
)
, scores_old_l1 AS (
  SELECT s.rid, s.issue_key, s.label,
         (SELECT log_prior FROM model_old_l1 WHERE label = 0 LIMIT 1)
           + COALESCE(SUM(f.tf_norm * m0.log_theta), 0) AS score0,
         (SELECT log_prior FROM model_old_l1 WHERE label = 1 LIMIT 1)
           + COALESCE(SUM(f.tf_norm * m1.log_theta), 0) AS score1
  FROM sided_old_l1 s
  LEFT JOIN features_old_l1 f ON f.rid = s.rid
  LEFT JOIN model_old_l1 m0 ON m0.term_index = f.term_index AND m0.label = 0
  LEFT JOIN model_old_l1 m1 ON m1.term_index = f.term_index AND m1.label = 1
  WHERE s.split = 'test'
  GROUP BY s.rid, s.issue_key, s.label
)
, predictions_old_l1 AS (
  SELECT *, 1.0 / (1.0 + exp(score0 - score1)) AS probability1,
         CASE WHEN score1 > score0 THEN 1 ELSE 0 END AS prediction
  FROM scores_old_l1
)
, levels_auc_old_l1 AS (
  SELECT round(score1, 9) AS s, COUNT(*) FILTER (WHERE label = 1) AS pos,
         COUNT(*) FILTER (WHERE label <> 1) AS neg
  FROM predictions_old_l1 GROUP BY 1
)
, area_auc_old_l1 AS (
  SELECT SUM(pos * (COALESCE(below, 0) + neg / 2.0)) AS pairs, SUM(pos) AS p, SUM(neg) AS n
  FROM (SELECT *, SUM(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below
        FROM levels_auc_old_l1)
)
, counts_old_l1 AS (
  SELECT COUNT(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         COUNT(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         COUNT(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         COUNT(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
  FROM predictions_old_l1
)
, ratios_old_l1 AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp * 1.0 / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp * 1.0 / (tp + fn) END AS recall,
         CASE WHEN tp + tn + fp + fn = 0 THEN 0.0 ELSE (tp + tn) * 1.0 / (tp + tn + fp + fn) END AS accuracy
  FROM counts_old_l1
)
SELECT 'naive_bayes' AS model, 'raw' AS features, 'complete' AS corpus, tp, tn, fp, fn,
       precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
       accuracy,
       (SELECT CASE WHEN p = 0 OR n = 0 THEN NULL ELSE pairs / (p * n) END FROM area_auc_complete_raw) AS auc
FROM ratios_complete_raw
UNION ALL
SELECT 'naive_bayes' AS model, 'l1' AS features, 'complete' AS corpus, tp, tn, fp, fn,
       precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
       accuracy,
       (SELECT CASE WHEN p = 0 OR n = 0 THEN NULL ELSE pairs / (p * n) END FROM area_auc_complete_l1) AS auc
FROM ratios_complete_l1
UNION ALL
SELECT 'naive_bayes' AS model, 'raw' AS features, 'old' AS corpus, tp, tn, fp, fn,
       precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
       accuracy,
       (SELECT CASE WHEN p = 0 OR n = 0 THEN NULL ELSE pairs / (p * n) END FROM area_auc_old_raw) AS auc
FROM ratios_old_raw
UNION ALL
SELECT 'naive_bayes' AS model, 'l1' AS features, 'old' AS corpus, tp, tn, fp, fn,
       precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
       accuracy,
       (SELECT CASE WHEN p = 0 OR n = 0 THEN NULL ELSE pairs / (p * n) END FROM area_auc_old_l1) AS auc
FROM ratios_old_l1
