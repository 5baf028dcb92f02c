SELECT row_index, issue_key, summary,
       regexp_replace(replace(regexp_replace(regexp_replace(replace(translate(replace(lower(regexp_replace(replace(regexp_replace(replace(replace(summary, chr(13), ' '), chr(10), ' '), '\[[^\n\r\x{85}\x{2028}\x{2029}]*\]', ' ', 'g'), chr(304), 'i' || chr(775)), '(\p{L})' || chr(931) || '(\P{L}|$)', '\1' || chr(962) || '\2', 'g')), '"', ''), '.,/#!$%^&*;:{}=_''~()?|', '                      '), '-', ' '), '[0-9]+', ' ', 'g'), '\[[a-zA-Z ]+[ \t\n\x0B\f\r]\]', '', 'g'), 'asf jira', ''), '[ \t\n\x0B\f\r]+', ' ', 'g') AS cleaned
FROM issue_summaries
