-- Pairs of staff who take part in the same records.
WITH u AS (SELECT DISTINCT email FROM {{unit_roster}} x WHERE email <> ''),
n AS (SELECT DISTINCT email FROM {{name_roster}} x WHERE email <> ''),
p AS (
    SELECT DISTINCT module, record_id, email FROM {{activity_rows}} x
    WHERE email IN (SELECT email FROM u UNION SELECT email FROM n)
)
SELECT a.email AS email_a, b.email AS email_b, count(*) AS records, count(DISTINCT a.module) AS modules,
       NOT ((a.email IN (SELECT email FROM u) AND b.email IN (SELECT email FROM u))
            OR (a.email IN (SELECT email FROM n) AND b.email IN (SELECT email FROM n))) AS cross_agency
FROM p a JOIN p b ON a.module = b.module AND a.record_id = b.record_id AND a.email < b.email
GROUP BY a.email, b.email
