WITH verdicts AS (
  SELECT issue_key, CASE WHEN classified = 'BUG' THEN 'BUG' ELSE 'NUG' END AS verdict
  FROM issue_labels
  UNION ALL
  SELECT issue_key, classified
  FROM relabelled_issues
  WHERE issue_key IS NOT NULL AND classified IS NOT NULL
)
SELECT issue_key, COUNT(*) AS n_rows, list_sort(list(DISTINCT verdict)) AS verdicts
FROM verdicts
GROUP BY issue_key
HAVING COUNT(DISTINCT verdict) >= 2
