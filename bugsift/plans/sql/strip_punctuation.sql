SELECT row_index, issue_key, summary,
       translate(summary, '.,/#!$%^&*;:{}=_''~()?|', '                      ') AS cleaned
FROM issue_summaries
