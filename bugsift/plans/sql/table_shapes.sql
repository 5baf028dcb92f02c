SELECT 'issue_labels' AS table_name, COUNT(*) AS n_rows, 3 AS n_columns, 'issue_key' AS key_column,
       COUNT(DISTINCT issue_key) AS n_distinct_keys, COUNT(*) - COUNT(issue_key) AS n_null_keys
FROM issue_labels
UNION ALL
SELECT 'issue_summaries', COUNT(*), 3, 'issue_key', COUNT(DISTINCT issue_key), COUNT(*) - COUNT(issue_key)
FROM issue_summaries
UNION ALL
SELECT 'relabelled_issues', COUNT(*), 4, 'issue_key', COUNT(DISTINCT issue_key), COUNT(*) - COUNT(issue_key)
FROM relabelled_issues
UNION ALL
SELECT 'issue_pages', COUNT(*), 5, 'url', COUNT(DISTINCT url), COUNT(*) - COUNT(url)
FROM issue_pages
