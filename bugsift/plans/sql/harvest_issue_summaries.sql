WITH keys AS (
  SELECT DISTINCT issue_key, 'https://issues.tracker.invalid/browse/' || issue_key AS url
  FROM issue_labels WHERE issue_key IS NOT NULL
),
usable AS (
  SELECT url, page_id, html,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM issue_pages
  WHERE status_code = 200 AND html IS NOT NULL AND html <> ''
),
any200 AS (SELECT DISTINCT url FROM issue_pages WHERE status_code = 200),
chosen AS (
  SELECT url, page_id,
         regexp_extract_all(regexp_replace(html, '(?is)<!--.*?(?:-->|\z)|<script(?:\s[^>]*)?>.*?(?:</script\s*>|\z)|<style(?:\s[^>]*)?>.*?(?:</style\s*>|\z)', '', 'g'), '(?is)<title(?:\s[^>]*)?>(.*?)</title\s*>', 1) AS raw_titles
  FROM usable WHERE rn = 1
),
titled AS (
  SELECT url, page_id, CASE WHEN len(raw_titles) > 0 THEN replace(replace(replace(replace(replace(replace(replace(raw_titles[1], '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&#x27;', ''''), '&apos;', ''''), '&amp;', '&') END AS title
  FROM chosen
)
SELECT k.issue_key, k.url,
       CASE WHEN t.url IS NOT NULL THEN 'ok' WHEN a.url IS NOT NULL THEN 'empty' ELSE 'missing' END AS status,
       t.page_id, t.title, CASE WHEN t.title IS NULL THEN NULL WHEN (CASE WHEN strpos(t.title, '- ASF') > 0 THEN strpos(t.title, '- ASF') ELSE length(t.title) + 1 END) >= strpos(t.title, ']') + 1 THEN substr(t.title, strpos(t.title, ']') + 1, (CASE WHEN strpos(t.title, '- ASF') > 0 THEN strpos(t.title, '- ASF') ELSE length(t.title) + 1 END) - (strpos(t.title, ']') + 1)) ELSE '' END AS summary
FROM keys k
LEFT JOIN titled t ON t.url = k.url
LEFT JOIN any200 a ON a.url = k.url
