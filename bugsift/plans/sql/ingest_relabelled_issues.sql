SELECT row_index, issue_key, summary, classified,
       CASE WHEN issue_key IS NULL OR summary IS NULL OR classified IS NULL THEN 'incomplete'
            WHEN classified NOT IN ('BUG', 'NUG') THEN 'bad_label' END AS reason
FROM relabelled_issues
