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
), test_stats AS (
  SELECT term, COUNT(*) AS doc_freq, SUM(tf) AS term_count
  FROM doc_terms WHERE split = 'test' GROUP BY term
)
, test_vocab AS (
  SELECT term, term_count, doc_freq FROM test_stats WHERE doc_freq >= 2
  QUALIFY row_number() OVER (ORDER BY term_count DESC, term) <= 262144
)
, unseen AS (SELECT * FROM test_vocab WHERE term NOT IN (SELECT term FROM vocab))
, unseen_list AS (SELECT COALESCE(list(term), CAST([] AS VARCHAR[])) AS terms FROM unseen)
SELECT s.issue_key, s.words_stem,
       list_filter(s.words_stem, lambda t: NOT list_contains(u.terms, t)) AS kept
FROM sided s JOIN unseen_list u ON true
WHERE s.split = 'test'
