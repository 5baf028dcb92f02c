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
), o_sided AS (
  SELECT p.*, CASE WHEN CAST(('0x' || substr(md5('4567:' || issue_key), 1, 8)) AS BIGINT) / 4294967296.0 < 0.8
                   THEN 'train' ELSE 'test' END AS split
  FROM prepared p WHERE batch = 'old'
)
, o_doc_terms AS (
  SELECT rid, split, term, COUNT(*) AS tf
  FROM (SELECT rid, split, unnest(words_stem) AS term FROM o_sided)
  GROUP BY rid, split, term
)
, o_stats AS (
  SELECT term, COUNT(*) AS doc_freq, SUM(tf) AS term_count
  FROM o_doc_terms WHERE split = 'train' GROUP BY term
)
, o_vocab AS (
  SELECT term, CAST(row_number() OVER (ORDER BY term_count DESC, term) - 1 AS INTEGER) AS term_index,
         term_count, doc_freq
  FROM o_stats WHERE doc_freq >= 2
  QUALIFY term_index < 262144
)
, o_features AS (
  SELECT d.rid, s.split, s.issue_key, s.label, d.term, v.term_index, d.tf,
         d.tf * 1.0 / SUM(d.tf) OVER (PARTITION BY d.rid) AS tf_norm
  FROM o_doc_terms d JOIN o_vocab v ON v.term = d.term JOIN o_sided s ON s.rid = d.rid
)
SELECT COALESCE(o.term, c.term) AS term, CASE WHEN o.term IS NULL THEN 'added' ELSE 'dropped' END AS status,
       o.term_index AS old_index, c.term_index AS complete_index,
       CASE WHEN o.term IS NULL THEN c.doc_freq ELSE o.doc_freq END AS doc_freq
FROM o_vocab o FULL OUTER JOIN vocab c ON o.term = c.term
WHERE o.term IS NULL OR c.term IS NULL
