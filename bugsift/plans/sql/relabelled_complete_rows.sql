SELECT issue_key, summary, classified
FROM relabelled_issues
WHERE issue_key IS NOT NULL AND summary IS NOT NULL AND classified IS NOT NULL
