-- E-mails connected by chains of shared names, with the least e-mail of each group.
WITH RECURSIVE listed AS (
    SELECT full_name AS name, email FROM user_export
    UNION SELECT name, email FROM {{unit_roster}} u
    UNION SELECT reported_by, reported_by_email FROM module_records
    UNION SELECT CASE WHEN first_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') OR last_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE first_name || ' ' || last_name END, email_address
          FROM name_staff_sheet WHERE email_address NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null')
), l AS MATERIALIZED (
    SELECT DISTINCT nullif(trim(regexp_replace(lower(nfc_normalize(name)), '[\x{09}-\x{0D}\x{1C}-\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '') AS name, trim(regexp_replace(lower(nfc_normalize(email)), '[\x{09}-\x{0D}\x{1C}-\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS email FROM listed WHERE trim(regexp_replace(lower(nfc_normalize(email)), '[\x{09}-\x{0D}\x{1C}-\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) <> ''
), near AS MATERIALIZED (SELECT DISTINCT a.email AS a, b.email AS b FROM l a JOIN l b ON a.name = b.name),
reached AS (
    SELECT email AS a, email AS b FROM l
    UNION
    SELECT reached.a, near.b FROM reached JOIN near ON near.a = reached.b
), g AS MATERIALIZED (SELECT a AS email, min(b) AS person FROM reached GROUP BY a)
SELECT g.email, g.person, count(DISTINCT m.email) AS emails, count(DISTINCT l.name) AS names
FROM g JOIN g m ON m.person = g.person JOIN l ON l.email = m.email
GROUP BY g.email, g.person
