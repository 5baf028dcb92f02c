SELECT row_index, issue_key, summary,
       regexp_replace(summary, '[ \t\n\x0B\f\r]+', ' ', 'g') AS cleaned
FROM issue_summaries
