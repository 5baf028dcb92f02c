SELECT issue_key, classified,
       CASE WHEN classified = 'BUG' THEN 'BUG' ELSE 'NUG' END AS verdict
FROM issue_labels
