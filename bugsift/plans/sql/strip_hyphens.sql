SELECT row_index, issue_key, summary, replace(summary, '-', ' ') AS cleaned
FROM issue_summaries
