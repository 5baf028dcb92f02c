SELECT classified, tracker_type, COUNT(*) AS n_rows,
       COUNT(*) * 1.0 / SUM(COUNT(*)) OVER (PARTITION BY classified) AS share
FROM issue_labels
GROUP BY classified, tracker_type
