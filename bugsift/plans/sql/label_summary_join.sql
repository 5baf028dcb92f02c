SELECT l.issue_key, l.classified, l.tracker_type, s.summary
FROM issue_labels l
JOIN issue_summaries s ON l.issue_key = s.issue_key
