SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day, status_code,
       COUNT(*) AS fetches, COUNT(DISTINCT url) AS distinct_urls,
       CAST(SUM(COALESCE(strlen(html), 0)) AS BIGINT) AS bytes
FROM issue_pages
GROUP BY 1, 2
