WITH corpus AS (
  SELECT l.issue_key,
         CASE WHEN l.classified = 'BUG' THEN 'BUG' ELSE 'NUG' END AS classified
  FROM issue_labels l JOIN issue_summaries s ON l.issue_key = s.issue_key
  UNION ALL
  SELECT issue_key, classified
  FROM relabelled_issues
  WHERE issue_key IS NOT NULL AND summary IS NOT NULL AND classified IS NOT NULL
),
train AS (
  SELECT issue_key, classified FROM corpus
  WHERE CAST(('0x' || substr(md5('1234:' || issue_key), 1, 8)) AS BIGINT) / 4294967296.0 < 0.8
),
hashed AS (
  SELECT issue_key, classified,
         CAST(('0x' || substr(md5('4444:' || issue_key), 1, 8)) AS BIGINT) / 4294967296.0 AS u2,
         CAST(('0x' || substr(md5('4444:fold:' || issue_key), 1, 8)) AS BIGINT) / 4294967296.0 AS v
  FROM train
)
SELECT issue_key, classified,
       CASE WHEN u2 < 0.8 THEN 'tune' ELSE 'holdout' END AS role,
       CASE WHEN u2 < 0.8 THEN CAST(floor(3 * v) AS INTEGER) END AS fold
FROM hashed
