WITH
--@page_summaries
, steps AS (
  SELECT *, CASE WHEN row_number() OVER w > 1 AND lag(summary) OVER w IS NOT DISTINCT FROM summary
                 THEN 0 ELSE 1 END AS is_new
  FROM page_summaries WINDOW w AS (PARTITION BY url ORDER BY fetched_at, page_id)
),
numbered AS (
  SELECT *, CAST(sum(is_new) OVER (PARTITION BY url ORDER BY fetched_at, page_id) AS INTEGER) AS version FROM steps
),
versions AS (
  SELECT url, version, any_value(summary) AS summary, min(fetched_at) AS valid_from, count(*) AS n_fetches
  FROM numbered GROUP BY url, version
)
SELECT url, version, summary, valid_from,
       lead(valid_from) OVER (PARTITION BY url ORDER BY version) AS valid_to, n_fetches
FROM versions
