SELECT row_index, issue_key, summary, lower(regexp_replace(replace(summary, chr(304), 'i' || chr(775)), '(\p{L})' || chr(931) || '(\P{L}|$)', '\1' || chr(962) || '\2', 'g')) AS cleaned
FROM issue_summaries
