WITH p AS (
  SELECT CASE WHEN classified = 'BUG' THEN 1 ELSE 0 END AS label,
         CASE WHEN tracker_type = 'BUG' THEN 1 ELSE 0 END AS prediction
  FROM issue_labels
)
SELECT COUNT(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
       COUNT(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
       COUNT(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
       COUNT(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
FROM p
