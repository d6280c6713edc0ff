-- Names held by two or more active accounts and how many credits they multiply into.
WITH shared AS (
    SELECT full_name, count(*) AS accounts
    FROM user_export
    WHERE TRY_CAST(is_active AS DOUBLE) = 1 AND full_name IS NOT NULL
    GROUP BY full_name HAVING count(*) >= 2
), rows AS (
    SELECT "user" AS full_name, count(*) AS n FROM module_collaborators WHERE "user" IS NOT NULL GROUP BY "user"
)
SELECT s.full_name, CAST(s.accounts AS BIGINT) AS accounts,
       CAST(coalesce(r.n, 0) AS BIGINT) AS collaborator_rows,
       CAST(s.accounts * coalesce(r.n, 0) AS BIGINT) AS credited_rows
FROM shared s LEFT JOIN rows r ON r.full_name = s.full_name
