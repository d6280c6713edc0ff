-- E-mails on both cleaned rosters, with their rows on each.
WITH u AS (SELECT email, count(*) AS n FROM {{unit_roster}} GROUP BY email),
     n AS (SELECT email, count(*) AS n FROM {{name_roster}} GROUP BY email)
SELECT u.email, CAST(u.n AS BIGINT) AS unit_rows, CAST(n.n AS BIGINT) AS name_rows
FROM u JOIN n ON n.email = u.email
