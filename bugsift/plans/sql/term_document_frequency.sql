WITH
--@prepared_corpus
, tdf AS (
  SELECT term, CAST(label AS INTEGER) AS label, COUNT(*) AS doc_freq, SUM(tf) AS term_count
  FROM (SELECT rid, label, term, COUNT(*) AS tf
        FROM (SELECT rid, label, unnest(words_stem) AS term FROM prepared) GROUP BY rid, label, term)
  GROUP BY term, label
)
SELECT term, label, doc_freq, term_count FROM tdf
