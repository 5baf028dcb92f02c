SELECT row_index, issue_key, summary,
       replace(replace(summary, chr(13), ' '), chr(10), ' ') AS cleaned
FROM issue_summaries
