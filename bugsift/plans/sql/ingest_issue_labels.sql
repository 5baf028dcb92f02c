WITH triples AS (
  SELECT issue_key, classified, tracker_type, COUNT(*) AS copies
  FROM issue_labels GROUP BY ALL
),
checked AS (
  SELECT *,
         CASE WHEN NOT COALESCE(regexp_full_match(issue_key, '[A-Z]+-[1-9][0-9]*'), false) THEN 'bad_key'
              WHEN classified IS NULL OR classified NOT IN ('BUG', 'RFE', 'IMPROVEMENT', 'DOCUMENTATION',
                'REFACTORING', 'BUILD_SYSTEM', 'CLEANUP', 'TEST', 'TASK', 'OTHER', 'SPEC',
                'DESIGN_DEFECT', 'BACKPORT', 'UNKNOWN') THEN 'bad_label' END AS check_reason
  FROM triples
)
SELECT issue_key, classified, tracker_type, copies,
       COALESCE(check_reason,
                CASE WHEN COUNT(*) FILTER (WHERE check_reason IS NULL) OVER (PARTITION BY issue_key) > 1
                     THEN 'conflict' END) AS reason
FROM checked
