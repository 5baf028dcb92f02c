WITH labelled AS (SELECT DISTINCT issue_key FROM issue_labels),
summarised AS (
  SELECT issue_key, bool_or(summary IS NOT NULL) AS has_text
  FROM issue_summaries GROUP BY issue_key
),
keys AS (
  SELECT COALESCE(l.issue_key, s.issue_key) AS issue_key,
         l.issue_key IS NOT NULL AS is_labelled, s.has_text
  FROM labelled l FULL OUTER JOIN summarised s ON l.issue_key = s.issue_key
)
SELECT CASE WHEN strpos(issue_key, '-') > 0 THEN split_part(issue_key, '-', 1) ELSE issue_key END AS project,
       COUNT(*) FILTER (WHERE is_labelled) AS labelled,
       COUNT(*) FILTER (WHERE is_labelled AND has_text) AS with_summary,
       COUNT(*) FILTER (WHERE is_labelled AND NOT has_text) AS null_only,
       COUNT(*) FILTER (WHERE is_labelled AND has_text IS NULL) AS no_row,
       COUNT(*) FILTER (WHERE NOT is_labelled) AS unlabelled
FROM keys
GROUP BY 1
