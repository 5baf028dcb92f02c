WITH texts AS (
  SELECT trim(summary, ' ') AS summary_text, issue_key
  FROM issue_summaries WHERE summary IS NOT NULL AND issue_key IS NOT NULL
  UNION ALL
  SELECT trim(summary, ' '), issue_key
  FROM relabelled_issues WHERE summary IS NOT NULL AND issue_key IS NOT NULL
)
SELECT summary_text, COUNT(DISTINCT issue_key) AS n_keys,
       list_sort(list(DISTINCT issue_key)) AS issue_keys
FROM texts
WHERE summary_text <> ''
GROUP BY summary_text
HAVING COUNT(DISTINCT issue_key) >= 2
