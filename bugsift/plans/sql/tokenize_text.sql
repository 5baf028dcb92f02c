WITH cleaned AS (
  SELECT row_index, issue_key,
         regexp_replace(replace(regexp_replace(regexp_replace(replace(translate(replace(lower(regexp_replace(replace(regexp_replace(replace(replace(summary, chr(13), ' '), chr(10), ' '), '\[[^\n\r\x{85}\x{2028}\x{2029}]*\]', ' ', 'g'), chr(304), 'i' || chr(775)), '(\p{L})' || chr(931) || '(\P{L}|$)', '\1' || chr(962) || '\2', 'g')), '"', ''), '.,/#!$%^&*;:{}=_''~()?|', '                      '), '-', ' '), '[0-9]+', ' ', 'g'), '\[[a-zA-Z ]+[ \t\n\x0B\f\r]\]', '', 'g'), 'asf jira', ''), '[ \t\n\x0B\f\r]+', ' ', 'g') AS cleaned
  FROM issue_summaries
),
parts AS (
  SELECT row_index, issue_key, cleaned, lower(cleaned) AS low,
         regexp_replace(lower(cleaned), '[ \t\n\x0B\f\r]+$', '') AS trimmed
  FROM cleaned
)
SELECT row_index, issue_key, cleaned,
       CASE WHEN low IS NULL THEN CAST([] AS VARCHAR[])
            WHEN low = '' THEN ['']
            WHEN trimmed = '' THEN CAST([] AS VARCHAR[])
            ELSE string_split_regex(trimmed, '[ \t\n\x0B\f\r]') END AS tokens
FROM parts
