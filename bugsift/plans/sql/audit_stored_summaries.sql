WITH
--@page_summaries
, stored AS (
  SELECT issue_key, summary, trim(summary, ' ' || chr(9) || chr(10) || chr(13)) AS text, count(*) AS copies
  FROM issue_summaries GROUP BY issue_key, summary
),
seen AS (
  SELECT k.issue_key, trim(p.summary, ' ' || chr(9) || chr(10) || chr(13)) AS text,
         row_number() OVER (PARTITION BY k.issue_key ORDER BY fetched_at DESC, page_id DESC) AS age
  FROM (SELECT DISTINCT issue_key FROM issue_summaries) k
  JOIN page_summaries p ON p.url = 'https://issues.tracker.invalid/browse/' || k.issue_key
),
likeness AS (
  SELECT issue_key, text, min(likeness) AS likeness
  FROM (SELECT issue_key, text, CASE WHEN age = 1 THEN 0 ELSE 1 END AS likeness FROM seen
        UNION ALL
        SELECT issue_key, trim(left(text, length(text) - 1), ' ' || chr(9) || chr(10) || chr(13)), 2
        FROM seen WHERE text <> '')
  GROUP BY issue_key, text
),
others AS (
  SELECT s.issue_key, s.text, min(o.issue_key) AS other
  FROM (SELECT DISTINCT issue_key, text FROM stored) s JOIN seen o ON o.text = s.text AND o.issue_key <> s.issue_key
  GROUP BY s.issue_key, s.text
),
judged AS (
  SELECT s.*, o.other,
         CASE WHEN s.text IS NULL OR s.text = '' THEN 'empty'
              WHEN l.likeness = 0 THEN 'current' WHEN l.likeness = 1 THEN 'outdated' WHEN l.likeness = 2 THEN 'cut'
              WHEN o.other IS NOT NULL THEN 'misplaced'
              WHEN s.issue_key NOT IN (SELECT issue_key FROM seen) THEN 'no_page' ELSE 'different' END AS status
  FROM stored s
  LEFT JOIN likeness l ON l.issue_key = s.issue_key AND l.text = s.text
  LEFT JOIN others o ON o.issue_key = s.issue_key AND o.text = s.text
)
SELECT issue_key, summary, copies, status, CASE WHEN status = 'misplaced' THEN other END AS found_under FROM judged
