WITH ranked AS (
  SELECT url, page_id, status_code, fetched_at,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn,
         COUNT(*) OVER (PARTITION BY url) AS n_fetches,
         COUNT(*) FILTER (WHERE status_code = 200 AND html IS NOT NULL AND html <> '')
           OVER (PARTITION BY url) AS n_ok
  FROM issue_pages
)
SELECT url, page_id, status_code, fetched_at, n_fetches, n_ok
FROM ranked WHERE rn = 1
