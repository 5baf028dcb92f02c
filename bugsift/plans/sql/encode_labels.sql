SELECT row_index, issue_key, classified,
       CAST(CASE WHEN classified = 'BUG' THEN 1 ELSE 0 END AS INTEGER) AS label
FROM relabelled_issues
