SELECT time_bucket(INTERVAL 1 HOUR, fetched_at) AS window_start, status_code,
       COUNT(*) AS fetches, COUNT(DISTINCT url) AS distinct_urls
FROM issue_pages
GROUP BY 1, 2
