-- Rows each roster cleaning rule removed, per agency; first rule wins.
WITH u AS (
    SELECT
        regexp_replace(CASE WHEN name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE name END, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS name,
        CASE WHEN e_mail IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE e_mail END AS e_mail
    FROM unit_staff_sheet
), uo AS (
    SELECT CASE WHEN name IS NULL THEN 'null_name'
                WHEN name IN ('N/A', 'NEW', 'OPEN') THEN 'placeholder'
                WHEN e_mail IS NULL THEN 'null_email'
                ELSE 'kept' END AS outcome
    FROM u
), n AS (
    SELECT CASE WHEN email_address IS NULL OR email_address IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN 'null_email' ELSE 'kept' END AS outcome
    FROM name_staff_sheet
), outcomes(agency, outcome) AS (
    VALUES ('unit', 'null_name'), ('unit', 'placeholder'), ('unit', 'null_email'), ('unit', 'kept'),
           ('name', 'null_email'), ('name', 'kept')
)
SELECT o.agency, o.outcome,
       CAST(CASE WHEN o.agency = 'unit' THEN (SELECT count(*) FROM uo WHERE uo.outcome = o.outcome)
                 ELSE (SELECT count(*) FROM n WHERE n.outcome = o.outcome) END AS BIGINT) AS rows
FROM outcomes o
