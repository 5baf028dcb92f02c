WITH
--@prepared_corpus
SELECT batch, classified, COUNT(*) AS n_docs, COUNT(*) FILTER (WHERE len(words_stem) = 0) AS n_empty,
       AVG(len(words_stem)) AS mean_tokens, CAST(MAX(len(words_stem)) AS INTEGER) AS max_tokens,
       CAST(SUM(len(words_stem)) AS BIGINT) AS total_tokens
FROM prepared GROUP BY batch, classified
