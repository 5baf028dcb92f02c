WITH hand AS (
  SELECT issue_key, tracker_type, CASE WHEN classified = 'BUG' THEN 'BUG' ELSE 'NUG' END AS hand_verdict
  FROM issue_labels
),
new AS (
  SELECT issue_key, classified AS new_verdict
  FROM relabelled_issues
  WHERE issue_key IS NOT NULL AND summary IS NOT NULL AND classified IS NOT NULL
)
SELECT h.tracker_type, COUNT(*) AS pairs,
       COUNT(*) FILTER (WHERE h.hand_verdict = n.new_verdict) AS agree,
       COUNT(*) FILTER (WHERE h.hand_verdict <> n.new_verdict) AS disagree,
       COUNT(*) FILTER (WHERE h.hand_verdict = n.new_verdict) * 1.0 / COUNT(*) AS agreement
FROM hand h JOIN new n ON h.issue_key = n.issue_key
GROUP BY h.tracker_type
