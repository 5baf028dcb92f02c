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
, train AS (
  SELECT rid, label, CAST(('0x' || substr(md5('4444:' || issue_key), 1, 8)) AS BIGINT) / 4294967296.0 AS u2, CAST(floor(3 * CAST(('0x' || substr(md5('4444:fold:' || issue_key), 1, 8)) AS BIGINT) / 4294967296.0) AS INTEGER) AS f
  FROM sided WHERE split = 'train'
)
, tune AS (SELECT rid, label, f AS fold FROM train WHERE u2 < 0.8)
, holdout AS (SELECT rid, label FROM train WHERE u2 >= 0.8)
, lams AS (SELECT CAST(lam AS DOUBLE) AS lam FROM (VALUES (0.0), (0.2), (0.4), (0.6), (0.8), (1.0)) t(lam))
, folds AS (SELECT fold FROM (VALUES (0), (1), (2)) t(fold))
, classes AS (SELECT label FROM (VALUES (0), (1)) t(label))
, vsize AS (SELECT COUNT(*) AS v FROM vocab)
, cv_docs AS (
  SELECT fo.fold, c.label, COUNT(t.rid) AS n
  FROM folds fo JOIN classes c ON true LEFT JOIN tune t ON t.fold <> fo.fold AND t.label = c.label
  GROUP BY fo.fold, c.label
)
, cv_counts AS (
  SELECT fo.fold, t.label, fe.term_index, SUM(fe.tf) AS n
  FROM folds fo JOIN tune t ON t.fold <> fo.fold JOIN features fe ON fe.rid = t.rid
  GROUP BY fo.fold, t.label, fe.term_index
)
, cv_grid AS (
  SELECT fo.fold, v.term_index, c.label FROM folds fo JOIN vocab v ON true JOIN classes c ON true
)
, cv_tot AS (
  SELECT g.fold, g.label, SUM(COALESCE(n.n, 0)) AS t
  FROM cv_grid g LEFT JOIN cv_counts n ON n.fold = g.fold AND n.label = g.label AND n.term_index = g.term_index
  GROUP BY g.fold, g.label
)
, cv_theta AS (
  SELECT g.fold, g.term_index, lm.lam,
         ln(COALESCE(n.n, 0) + lm.lam) - ln(tt.t + lm.lam * (SELECT v FROM vsize)) AS lt
  FROM cv_grid g JOIN lams lm ON true
  LEFT JOIN cv_counts n ON n.fold = g.fold AND n.label = g.label AND n.term_index = g.term_index
  JOIN cv_tot tt ON tt.fold = g.fold AND tt.label = g.label
  WHERE g.label = 1
)
, cv_prior AS (
  SELECT d.fold, lm.lam, ln(d.n + lm.lam) - ln(a.total + 2 * lm.lam) AS lp
  FROM cv_docs d JOIN lams lm ON true
  JOIN (SELECT fold, SUM(n) AS total FROM cv_docs GROUP BY fold) a ON a.fold = d.fold
  WHERE d.label = 1
)
, cv_sums AS (
  SELECT t.rid, th.lam, SUM(fe.tf * th.lt) AS s1
  FROM tune t JOIN features fe ON fe.rid = t.rid
  JOIN cv_theta th ON th.fold = t.fold AND th.term_index = fe.term_index
  GROUP BY t.rid, th.lam
)
, cv_scored AS (
  SELECT t.rid, t.fold, t.label, lm.lam, p.lp + COALESCE(s.s1, 0) AS score1
  FROM tune t JOIN lams lm ON true
  JOIN cv_prior p ON p.fold = t.fold AND p.lam = lm.lam
  LEFT JOIN cv_sums s ON s.rid = t.rid AND s.lam = lm.lam
)
, cv_levels AS (
  SELECT lam, fold, round(score1, 9) AS s, COUNT(*) FILTER (WHERE label = 1) AS pos,
         COUNT(*) FILTER (WHERE label <> 1) AS neg
  FROM cv_scored GROUP BY lam, fold, round(score1, 9)
)
, cv_auc AS (
  SELECT lam, fold,
         CASE WHEN SUM(pos) = 0 OR SUM(neg) = 0 THEN NULL
              ELSE SUM(pos * (COALESCE(below, 0) + neg / 2.0)) / (SUM(pos) * SUM(neg)) END AS auc
  FROM (SELECT *, SUM(neg) OVER (PARTITION BY lam, fold ORDER BY s
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below
        FROM cv_levels)
  GROUP BY lam, fold
)
, nan_flags AS (SELECT lam, bool_or(isnan(score1)) AS has_nan FROM cv_scored GROUP BY lam)
, summary AS (
  SELECT lm.lam AS smoothing,
         CASE WHEN COALESCE(nf.has_nan, false) THEN NULL ELSE AVG(a.auc) END AS mean_auc
  FROM lams lm LEFT JOIN cv_auc a ON a.lam = lm.lam LEFT JOIN nan_flags nf ON nf.lam = lm.lam
  GROUP BY lm.lam, nf.has_nan
)
, best AS (
  SELECT smoothing FROM summary WHERE mean_auc IS NOT NULL ORDER BY mean_auc DESC, smoothing LIMIT 1
)
, h_counts AS (
  SELECT t.label, fe.term_index, SUM(fe.tf) AS n
  FROM tune t JOIN features fe ON fe.rid = t.rid GROUP BY t.label, fe.term_index
)
, h_tot AS (
  SELECT c.label, COALESCE(SUM(h.n), 0) AS t
  FROM classes c LEFT JOIN h_counts h ON h.label = c.label GROUP BY c.label
)
, h_docs AS (
  SELECT c.label, COUNT(t.rid) AS n FROM classes c LEFT JOIN tune t ON t.label = c.label GROUP BY c.label
)
, h_theta AS (
  SELECT v.term_index,
         ln(COALESCE(h.n, 0) + b.smoothing) - ln(tt.t + b.smoothing * (SELECT v FROM vsize)) AS lt
  FROM vocab v JOIN best b ON true
  LEFT JOIN h_counts h ON h.term_index = v.term_index AND h.label = 1
  JOIN h_tot tt ON tt.label = 1
)
, h_prior AS (
  SELECT ln(d.n + b.smoothing) - ln((SELECT SUM(n) FROM h_docs) + 2 * b.smoothing) AS lp
  FROM h_docs d JOIN best b ON true WHERE d.label = 1
)
, h_scored AS (
  SELECT h.rid, h.label, (SELECT lp FROM h_prior) + COALESCE(SUM(fe.tf * th.lt), 0) AS score1
  FROM holdout h LEFT JOIN features fe ON fe.rid = h.rid
  LEFT JOIN h_theta th ON th.term_index = fe.term_index
  GROUP BY h.rid, h.label
)
, h_levels AS (
  SELECT round(score1, 9) AS s, COUNT(*) FILTER (WHERE label = 1) AS pos,
         COUNT(*) FILTER (WHERE label <> 1) AS neg
  FROM h_scored GROUP BY 1
)
, h_auc AS (
  SELECT CASE WHEN SUM(pos) = 0 OR SUM(neg) = 0 THEN NULL
              ELSE SUM(pos * (COALESCE(below, 0) + neg / 2.0)) / (SUM(pos) * SUM(neg)) END AS auc
  FROM (SELECT *, SUM(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below
        FROM h_levels)
)
SELECT s.smoothing, s.mean_auc, COALESCE(s.smoothing = b.smoothing, false) AS is_best,
       CASE WHEN s.smoothing = b.smoothing THEN (SELECT auc FROM h_auc) END AS holdout_auc
FROM summary s LEFT JOIN best b ON true
