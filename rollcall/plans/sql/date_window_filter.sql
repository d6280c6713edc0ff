-- Records whose created date lies in 2026-10-01 .. 2026-11-10.
SELECT * FROM module_records
WHERE CAST(created AS DATE) BETWEEN DATE '2026-10-01' AND DATE '2026-11-10'
