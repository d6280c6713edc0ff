-- Working name, display header and place of every module metric column for Oct-2026.
WITH suffixes(j, metric, suffix) AS (VALUES (0, 'created', 'Created Oct-2026'), (1, 'modified', 'Modified Oct-2026'), (2, 'created_ytd', 'Created YTD'), (3, 'collab_created', 'Collaborated Created Oct-2026'), (4, 'collab_modified', 'Collaborated Modified Oct-2026'), (5, 'collab_created_ytd', 'Collaborated Created YTD')),
ranked AS (SELECT module, label, dense_rank() OVER (ORDER BY module) - 1 AS rank FROM module_catalog)
SELECT k.module, k.label, s.metric, s.metric || '_' || CAST(k.module AS VARCHAR) AS "column",
       k.label || ' ' || s.suffix AS header, CAST(k.rank * 6 + s.j + 1 AS INTEGER) AS position
FROM ranked k, suffixes s
