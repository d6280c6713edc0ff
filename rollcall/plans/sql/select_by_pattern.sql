-- Module column headers containing 'Created Oct-2026' but not 'Collaborated ', with their place among the 36.
WITH suffixes(j, suffix) AS (VALUES (0, 'Created Oct-2026'), (1, 'Modified Oct-2026'), (2, 'Created YTD'), (3, 'Collaborated Created Oct-2026'), (4, 'Collaborated Modified Oct-2026'), (5, 'Collaborated Created YTD')),
ranked AS (SELECT module, label, dense_rank() OVER (ORDER BY module) - 1 AS rank FROM module_catalog),
cols AS (
    SELECT k.label || ' ' || s.suffix AS column_name, CAST(k.rank * 6 + s.j + 1 AS INTEGER) AS position
    FROM ranked k, suffixes s
)
SELECT column_name, position FROM cols
WHERE contains(column_name, 'Created Oct-2026') AND NOT contains(column_name, 'Collaborated ')
