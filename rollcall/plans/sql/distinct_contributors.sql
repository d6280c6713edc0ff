-- Exact number of distinct people (both roles) on records created in 2026-10-01 .. 2026-11-10, per catalog module.
SELECT c.module, c.label, CAST(count(DISTINCT a.email) AS DOUBLE) AS contributors
FROM module_catalog c
LEFT JOIN {{activity_rows}} a
    ON a.module = c.module AND CAST(a.created AS DATE) BETWEEN DATE '2026-10-01' AND DATE '2026-11-10'
GROUP BY c.module, c.label
