SELECT row_index, issue_key, summary, regexp_replace(summary, '[0-9]+', ' ', 'g') AS cleaned
FROM issue_summaries
