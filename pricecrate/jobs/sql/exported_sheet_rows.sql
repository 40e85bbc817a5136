-- The data rows of the exported workbooks, at 50,000 to a file.
-- Uses: site_sheet_cells
WITH outputs AS (
    SELECT site AS output, run_id, row_pos, cells FROM site_sheet_cells
    UNION ALL
    SELECT 'Master', run_id, row_pos, [*COLUMNS(* EXCLUDE (run_id, row_pos, scraped_at))] FROM master_archive
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY output ORDER BY run_id, row_pos) - 1 AS place FROM outputs
)
SELECT output, (place // 50000)::INTEGER AS file_no, (place % 50000 + 2)::INTEGER AS sheet_row,
    [regexp_replace(coalesce(cell, ''), '[\x00-\x08\x0b\x0c\x0e-\x1f\x{fffe}\x{ffff}]', '', 'g') FOR cell IN cells]
        AS cells
FROM numbered
