WITH keys AS (
  SELECT DISTINCT issue_key, 'https://issues.tracker.invalid/browse/' || issue_key AS url
  FROM issue_labels WHERE issue_key IS NOT NULL
),
per_url AS (
  SELECT url, COUNT(*) AS fetches,
         bool_or(status_code = 200 AND html IS NOT NULL AND html <> '') AS has_usable,
         bool_or(status_code = 200) AS has_200
  FROM issue_pages GROUP BY url
),
looked AS (
  SELECT k.issue_key,
         CASE WHEN p.has_usable THEN 'ok' WHEN p.has_200 THEN 'empty' ELSE 'missing' END AS status,
         COALESCE(p.fetches, 0) AS fetches
  FROM keys k LEFT JOIN per_url p ON p.url = k.url
)
SELECT CASE WHEN strpos(issue_key, '-') > 0 THEN split_part(issue_key, '-', 1) ELSE issue_key END AS project,
       COUNT(*) AS keys, COUNT(*) FILTER (WHERE status = 'ok') AS ok,
       COUNT(*) FILTER (WHERE status = 'empty') AS empty,
       COUNT(*) FILTER (WHERE status = 'missing') AS missing,
       CAST(SUM(fetches) AS BIGINT) AS fetches
FROM looked GROUP BY 1
