WITH keys AS (
  SELECT DISTINCT issue_key, 'https://issues.tracker.invalid/browse/' || issue_key AS url
  FROM issue_labels WHERE issue_key IS NOT NULL
),
usable AS (
  SELECT url, page_id, fetched_at, html,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM issue_pages
  WHERE status_code = 200 AND html IS NOT NULL AND html <> ''
),
any200 AS (SELECT DISTINCT url FROM issue_pages WHERE status_code = 200)
SELECT k.issue_key, k.url,
       CASE WHEN u.url IS NOT NULL THEN 'ok' WHEN a.url IS NOT NULL THEN 'empty' ELSE 'missing' END AS status,
       u.page_id, u.fetched_at, u.html
FROM keys k
LEFT JOIN usable u ON u.url = k.url AND u.rn = 1
LEFT JOIN any200 a ON a.url = k.url
