SELECT row_index, issue_key, summary, replace(summary, 'asf jira', '') AS cleaned
FROM issue_summaries
