-- Twelve monthly unit reports (periods 2025-10 .. 2026-09) as one long table.
WITH w AS (
    SELECT strftime(m, '%Y-%m') AS period, CAST(m AS DATE) AS lo,
           CAST(m + INTERVAL 1 MONTH + INTERVAL 9 DAY AS DATE) AS hi
    FROM generate_series(TIMESTAMP '2025-10-01', TIMESTAMP '2026-09-01', INTERVAL 1 MONTH) g(m)
), a AS (SELECT * FROM {{activity_rows}}),
win AS (
    SELECT w.period, a.email,
           count_if(a.role = 'reporter' AND CAST(a.created AS DATE) BETWEEN w.lo AND w.hi) AS created,
           count_if(a.role = 'reporter' AND CAST(a.modified AS DATE) BETWEEN w.lo AND w.hi) AS modified,
           count_if(a.role = 'collaborator' AND CAST(a.created AS DATE) BETWEEN w.lo AND w.hi) AS collab_created,
           count_if(a.role = 'collaborator' AND CAST(a.modified AS DATE) BETWEEN w.lo AND w.hi) AS collab_modified
    FROM a, w GROUP BY w.period, a.email
), ytd AS (
    SELECT email, count_if(role = 'reporter') AS created_ytd, count_if(role = 'collaborator') AS collab_created_ytd
    FROM a GROUP BY email
), rows AS (
    SELECT w.period, coalesce(r.unit, '0') AS unit, r.name, r.email,
           CAST(coalesce(win.created, 0) AS BIGINT) AS created,
           CAST(coalesce(win.modified, 0) AS BIGINT) AS modified,
           CAST(coalesce(ytd.created_ytd, 0) AS BIGINT) AS created_ytd,
           CAST(coalesce(win.collab_created, 0) AS BIGINT) AS collab_created,
           CAST(coalesce(win.collab_modified, 0) AS BIGINT) AS collab_modified,
           CAST(coalesce(ytd.collab_created_ytd, 0) AS BIGINT) AS collab_created_ytd
    FROM {{unit_roster}} r CROSS JOIN w
    LEFT JOIN win ON win.period = w.period AND win.email = r.email AND r.email <> ''
    LEFT JOIN ytd ON ytd.email = r.email AND r.email <> ''
)
SELECT *, (created = 0 AND modified = 0 AND collab_created = 0 AND collab_modified = 0) AS zero_entries FROM rows
