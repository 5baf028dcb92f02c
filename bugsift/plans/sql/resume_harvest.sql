WITH keys AS (
  SELECT DISTINCT issue_key, 'https://issues.tracker.invalid/browse/' || issue_key AS url
  FROM issue_labels WHERE issue_key IS NOT NULL
),
usable AS (
  SELECT DISTINCT url FROM issue_pages
  WHERE status_code = 200 AND html IS NOT NULL AND html <> ''
),
attempts AS (
  SELECT url, COUNT(*) AS attempts,
         arg_max(status_code, (fetched_at, page_id)) AS last_status
  FROM issue_pages GROUP BY url
)
SELECT k.issue_key, k.url, COALESCE(a.attempts, 0) AS attempts, a.last_status
FROM keys k
LEFT JOIN attempts a ON a.url = k.url
WHERE k.url NOT IN (SELECT url FROM usable)
