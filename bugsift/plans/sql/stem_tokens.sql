WITH
--@summary_stems
SELECT k.row_index, k.issue_key, k.kept, CAST(COALESCE(s.stems, []) AS VARCHAR[]) AS stems
FROM k_kept k
LEFT JOIN k_stems s ON s.rid = k.rid
