WITH corpus AS (
  SELECT l.issue_key,
         CASE WHEN l.classified = 'BUG' THEN 'BUG' ELSE 'NUG' END AS classified, 'old' AS batch
  FROM issue_labels l JOIN issue_summaries s ON l.issue_key = s.issue_key
  UNION ALL
  SELECT issue_key, classified, 'new'
  FROM relabelled_issues
  WHERE issue_key IS NOT NULL AND summary IS NOT NULL AND classified IS NOT NULL
),
corpora AS (
  SELECT 'complete' AS corpus, '1234' AS seed, issue_key, classified FROM corpus
  UNION ALL
  SELECT 'old', '4567', issue_key, classified FROM corpus WHERE batch = 'old'
),
hashed AS (
  SELECT corpus, issue_key, classified,
         CAST(('0x' || substr(md5(seed || ':' || issue_key), 1, 8)) AS BIGINT) / 4294967296.0 AS u
  FROM corpora
)
SELECT corpus, issue_key, classified, u, CASE WHEN u < 0.8 THEN 'train' ELSE 'test' END AS split
FROM hashed
