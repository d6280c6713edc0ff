-- Unit roster e-mails on two or more rows; a null unit counts as one value.
SELECT email, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT unit) + max(CASE WHEN unit IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS units,
       CAST(count(DISTINCT name) AS BIGINT) AS names
FROM {{unit_roster}}
GROUP BY email HAVING count(*) >= 2
