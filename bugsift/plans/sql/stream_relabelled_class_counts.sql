SELECT classified, COUNT(*) AS n_rows, COUNT(DISTINCT issue_key) AS n_keys
FROM relabelled_issues
WHERE issue_key IS NOT NULL AND summary IS NOT NULL AND classified IS NOT NULL
GROUP BY classified
