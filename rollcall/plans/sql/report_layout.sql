-- Column order and display headers of both reports for the report month Oct-2026.
WITH suffixes(j, suffix) AS (VALUES (0, 'Created Oct-2026'), (1, 'Modified Oct-2026'), (2, 'Created YTD'), (3, 'Collaborated Created Oct-2026'), (4, 'Collaborated Modified Oct-2026'), (5, 'Collaborated Created YTD')),
ranked AS (SELECT module, label, dense_rank() OVER (ORDER BY module) - 1 AS rank FROM module_catalog),
fixed(report, position, column_name) AS (VALUES
    ('unit', 1, 'Unit #'),
    ('unit', 2, 'Job Class'),
    ('unit', 3, '0 Entries'),
    ('unit', 4, 'Name'),
    ('unit', 5, 'email'),
    ('unit', 6, 'Total Entries Created Oct-2026'),
    ('unit', 7, 'Total Entries Modified Oct-2026'),
    ('unit', 8, 'Total Entries Created YTD'),
    ('unit', 9, 'Total Entries Collaborated Created Oct-2026'),
    ('unit', 10, 'Total Entries Collaborated Modified Oct-2026'),
    ('unit', 11, 'Total Entries Collaborated Created YTD'),
    ('name', 1, '0 Entries'),
    ('name', 2, 'Name'),
    ('name', 3, 'Email'),
    ('name', 4, 'Total Entries Created Oct-2026'),
    ('name', 5, 'Total Entries Modified Oct-2026'),
    ('name', 6, 'Total Entries Created YTD'),
    ('name', 7, 'Total Entries Collaborated Created Oct-2026'),
    ('name', 8, 'Total Entries Collaborated Modified Oct-2026'),
    ('name', 9, 'Total Entries Collaborated Created YTD')
)
SELECT report, CAST(position AS INTEGER) AS position, column_name FROM fixed
UNION ALL
SELECT r.report, CAST(r.lead + k.rank * 6 + s.j + 1 AS INTEGER) AS position, k.label || ' ' || s.suffix AS column_name
FROM ranked k, suffixes s, (VALUES ('unit', 11), ('name', 9)) r(report, lead)
