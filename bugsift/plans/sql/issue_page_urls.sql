SELECT DISTINCT issue_key, 'https://issues.tracker.invalid/browse/' || issue_key AS url
FROM issue_labels
WHERE issue_key IS NOT NULL
