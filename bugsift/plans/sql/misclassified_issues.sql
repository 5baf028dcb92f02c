SELECT issue_key, classified, tracker_type,
       CASE WHEN classified = 'BUG' THEN 'FN' ELSE 'FP' END AS outcome
FROM issue_labels
WHERE COALESCE(classified = 'BUG', false) <> COALESCE(tracker_type = 'BUG', false)
