WITH
--@prepared_corpus
SELECT batch, classified, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE len(words_stem) = 0) AS n_without_tokens
FROM prepared GROUP BY batch, classified
