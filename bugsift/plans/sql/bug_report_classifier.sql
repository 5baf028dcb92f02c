WITH
--@prepared_corpus
, sided AS (
  SELECT p.*, CASE WHEN CAST(('0x' || substr(md5('1234:' || issue_key), 1, 8)) AS BIGINT) / 4294967296.0 < 0.8
                   THEN 'train' ELSE 'test' END AS split
  FROM prepared p 
)
, doc_terms AS (
  SELECT rid, split, term, COUNT(*) AS tf
  FROM (SELECT rid, split, unnest(words_stem) AS term FROM sided)
  GROUP BY rid, split, term
)
, stats AS (
  SELECT term, COUNT(*) AS doc_freq, SUM(tf) AS term_count
  FROM doc_terms WHERE split = 'train' GROUP BY term
)
, vocab AS (
  SELECT term, CAST(row_number() OVER (ORDER BY term_count DESC, term) - 1 AS INTEGER) AS term_index,
         term_count, doc_freq
  FROM stats WHERE doc_freq >= 2
  QUALIFY term_index < 262144
)
, features AS (
  SELECT d.rid, s.split, s.issue_key, s.label, d.term, v.term_index, d.tf,
         d.tf * 1.0 / SUM(d.tf) OVER (PARTITION BY d.rid) AS tf_norm
  FROM doc_terms d JOIN vocab v ON v.term = d.term JOIN sided s ON s.rid = d.rid
)
, nb_docs AS (
  SELECT l.label, COUNT(s.rid) AS n
  FROM (VALUES (0), (1)) l(label) LEFT JOIN sided s ON s.label = l.label AND s.split = 'train'
  GROUP BY l.label
)
, nb_counts AS (
  SELECT label, term_index, SUM(tf) AS n FROM features WHERE split = 'train' GROUP BY label, term_index
)
, nb_grid AS (
  SELECT term, term_index, 0 AS label FROM vocab UNION ALL SELECT term, term_index, 1 FROM vocab
)
, nb_totals AS (
  SELECT g.label, SUM(COALESCE(c.n, 0)) AS t
  FROM nb_grid g LEFT JOIN nb_counts c ON c.label = g.label AND c.term_index = g.term_index
  GROUP BY g.label
)
, model AS (
  SELECT g.label, g.term, g.term_index,
         ln(d.n + 1.0) - ln((SELECT SUM(n) FROM nb_docs) + 2.0) AS log_prior,
         ln(COALESCE(c.n, 0) + 1.0) - ln(t.t + (SELECT COUNT(*) FROM vocab)) AS log_theta
  FROM nb_grid g
  LEFT JOIN nb_counts c ON c.label = g.label AND c.term_index = g.term_index
  JOIN nb_totals t ON t.label = g.label
  JOIN nb_docs d ON d.label = g.label
)
, scores AS (
  SELECT s.rid, s.issue_key, s.label,
         (SELECT log_prior FROM model WHERE label = 0 LIMIT 1)
           + COALESCE(SUM(f.tf * m0.log_theta), 0) AS score0,
         (SELECT log_prior FROM model WHERE label = 1 LIMIT 1)
           + COALESCE(SUM(f.tf * m1.log_theta), 0) AS score1
  FROM sided s
  LEFT JOIN features f ON f.rid = s.rid
  LEFT JOIN model m0 ON m0.term_index = f.term_index AND m0.label = 0
  LEFT JOIN model m1 ON m1.term_index = f.term_index AND m1.label = 1
  WHERE s.split = 'test'
  GROUP BY s.rid, s.issue_key, s.label
)
, predictions AS (
  SELECT *, 1.0 / (1.0 + exp(score0 - score1)) AS probability1,
         CASE WHEN score1 > score0 THEN 1 ELSE 0 END AS prediction
  FROM scores
)
, levels_auc AS (
  SELECT round(score1, 9) AS s, COUNT(*) FILTER (WHERE label = 1) AS pos,
         COUNT(*) FILTER (WHERE label <> 1) AS neg
  FROM predictions GROUP BY 1
)
, area_auc AS (
  SELECT SUM(pos * (COALESCE(below, 0) + neg / 2.0)) AS pairs, SUM(pos) AS p, SUM(neg) AS n
  FROM (SELECT *, SUM(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below
        FROM levels_auc)
)
, counts AS (
  SELECT COUNT(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         COUNT(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         COUNT(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         COUNT(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
  FROM predictions
)
, ratios AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp * 1.0 / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp * 1.0 / (tp + fn) END AS recall,
         CASE WHEN tp + tn + fp + fn = 0 THEN 0.0 ELSE (tp + tn) * 1.0 / (tp + tn + fp + fn) END AS accuracy
  FROM counts
)
SELECT tp, tn, fp, fn, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
       accuracy, (SELECT CASE WHEN p = 0 OR n = 0 THEN NULL ELSE pairs / (p * n) END FROM area_auc) AS auc
FROM ratios
