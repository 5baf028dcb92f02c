WITH p AS (
  SELECT CASE WHEN classified = 'BUG' THEN 1 ELSE 0 END AS label,
         CASE WHEN tracker_type = 'BUG' THEN 1 ELSE 0 END AS prediction
  FROM issue_labels
),
c AS (
  SELECT COUNT(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         COUNT(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         COUNT(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         COUNT(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
  FROM p
),
r AS (
  SELECT *,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp * 1.0 / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp * 1.0 / (tp + fn) END AS recall,
         CASE WHEN tp + tn + fp + fn = 0 THEN 0.0 ELSE (tp + tn) * 1.0 / (tp + tn + fp + fn) END AS accuracy
  FROM c
)
SELECT tp, tn, fp, fn, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
       accuracy
FROM r
