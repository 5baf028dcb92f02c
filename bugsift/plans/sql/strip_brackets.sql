SELECT row_index, issue_key, summary,
       regexp_replace(summary, '\[[^\n\r\x{85}\x{2028}\x{2029}]*\]', ' ', 'g') AS cleaned
FROM issue_summaries
