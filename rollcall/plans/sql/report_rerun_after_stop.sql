-- Rows and zero-activity rows of the unit report for periods 2026-10 and 2026-11.
WITH w(period, lo, hi) AS (VALUES
    ('2026-10', DATE '2026-10-01', DATE '2026-11-10'),
    ('2026-11', DATE '2026-11-01', DATE '2026-12-10')
), t AS (
    SELECT w.period, a.email, count(*) AS n
    FROM {{activity_rows}} a, w
    WHERE CAST(a.created AS DATE) BETWEEN w.lo AND w.hi OR CAST(a.modified AS DATE) BETWEEN w.lo AND w.hi
    GROUP BY w.period, a.email
)
SELECT w.period, CAST(count(*) AS BIGINT) AS report_rows, CAST(count_if(t.n IS NULL) AS BIGINT) AS zero_entry_rows
FROM {{unit_roster}} r CROSS JOIN w
LEFT JOIN t ON t.period = w.period AND t.email = r.email AND r.email <> ''
GROUP BY w.period
