WITH
--@summary_stems
, stemmed AS (
  SELECT k.row_index, k.issue_key, CAST(COALESCE(s.stems, []) AS VARCHAR[]) AS stems
  FROM k_kept k
  LEFT JOIN k_stems s ON s.rid = k.rid
)
SELECT row_index, issue_key, stems, list_filter(stems, lambda t: length(t) >= 3) AS words_stem
FROM stemmed
