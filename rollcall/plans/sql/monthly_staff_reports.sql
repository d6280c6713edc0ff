-- Summary of the month's two reports: rows and rows flagged for no window activity.
SELECT 'unit' AS agency, '2026-10' AS period, CAST(count(*) AS BIGINT) AS report_rows,
       CAST(count_if("0 Entries") AS BIGINT) AS zero_entry_rows
FROM {{unit_staff_report}}
UNION ALL
SELECT 'name' AS agency, '2026-10' AS period, CAST(count(*) AS BIGINT) AS report_rows,
       CAST(count_if("0 Entries") AS BIGINT) AS zero_entry_rows
FROM {{name_staff_report}}
