-- Character references: the seven forms that page titles carry.
WITH keys AS (
  SELECT DISTINCT issue_key, 'https://issues.tracker.invalid/browse/' || issue_key AS url
  FROM issue_labels WHERE issue_key IS NOT NULL
),
usable AS (
  SELECT url, html, loads.n,
         row_number() OVER (PARTITION BY loads.n, url ORDER BY fetched_at DESC, page_id DESC) AS place
  FROM issue_pages JOIN (VALUES (1), (2)) loads(n) ON loads.n = 2 OR fetched_at < TIMESTAMP '2026-03-16 00:00:00'
  WHERE status_code = 200 AND html IS NOT NULL AND html <> ''
),
chosen AS (
  SELECT n, url, regexp_extract_all(regexp_replace(html, '(?is)<!--.*?(?:-->|\z)|<script(?:\s[^>]*)?>.*?(?:</script\s*>|\z)|<style(?:\s[^>]*)?>.*?(?:</style\s*>|\z)', '', 'g'), '(?is)<title(?:\s[^>]*)?>(.*?)</title\s*>', 1) AS raw_titles
  FROM usable WHERE place = 1
),
titled AS (SELECT n, url, CASE WHEN len(raw_titles) > 0 THEN replace(replace(replace(replace(replace(replace(replace(raw_titles[1], '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&#x27;', ''''), '&apos;', ''''), '&amp;', '&') END AS title FROM chosen),
summaries AS (SELECT n, url, CASE WHEN title IS NULL THEN NULL WHEN (CASE WHEN strpos(title, '- ASF') > 0 THEN strpos(title, '- ASF') ELSE length(title) + 1 END) >= strpos(title, ']') + 1 THEN substr(title, strpos(title, ']') + 1, (CASE WHEN strpos(title, '- ASF') > 0 THEN strpos(title, '- ASF') ELSE length(title) + 1 END) - (strpos(title, ']') + 1)) ELSE '' END AS summary FROM titled)
SELECT k.issue_key, a.summary AS old_summary, b.summary,
       CASE WHEN a.summary IS NOT DISTINCT FROM b.summary THEN 'unchanged' WHEN a.summary IS NULL THEN 'added'
            WHEN b.summary IS NULL THEN 'lost' ELSE 'changed' END AS change
FROM keys k
LEFT JOIN summaries a ON a.url = k.url AND a.n = 1
LEFT JOIN summaries b ON b.url = k.url AND b.n = 2
