WITH
--@prepared_corpus
SELECT issue_key, summary, words_stem, classified, batch FROM prepared
