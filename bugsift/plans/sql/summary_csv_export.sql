SELECT CAST(row_number() OVER (ORDER BY issue_key NULLS FIRST, summary NULLS FIRST) - 1 AS VARCHAR) AS _c0,
       NULLIF(issue_key, '') AS issue_key, NULLIF(summary, '') AS summary
FROM issue_summaries
