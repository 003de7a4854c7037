SELECT file_no, sheet_row, place, trim(entry.header, $SPACE) AS header, entry.kind AS kind, entry.cell AS cell
FROM (
    SELECT file_no, sheet_row, unnest(extras) AS entry, generate_subscripts(extras, 1) AS place
    FROM municipal_results
)
WHERE entry.header IS NOT NULL AND entry.kind IS NOT NULL AND entry.cell IS NOT NULL
