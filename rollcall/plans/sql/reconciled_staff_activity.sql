-- Window activity per person of the unit roster, by normalised e-mails and names, from current records.
WITH staff AS (SELECT DISTINCT trim(regexp_replace(lower(nfc_normalize(email)), '[\x{09}-\x{0D}\x{1C}-\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS email FROM {{unit_roster}} r WHERE trim(regexp_replace(lower(nfc_normalize(email)), '[\x{09}-\x{0D}\x{1C}-\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) <> ''),
r AS (
    SELECT module, record_id, trim(regexp_replace(lower(nfc_normalize(reported_by_email)), '[\x{09}-\x{0D}\x{1C}-\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS email,
           coalesce(CAST(created AS DATE) BETWEEN DATE '2026-10-01' AND DATE '2026-11-10', false) AS c,
           coalesce(CAST(modified AS DATE) BETWEEN DATE '2026-10-01' AND DATE '2026-11-10', false) AS m
    FROM {{current_records}} x
), a AS (
    SELECT trim(regexp_replace(lower(nfc_normalize(full_name)), '[\x{09}-\x{0D}\x{1C}-\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS name, trim(regexp_replace(lower(nfc_normalize(email)), '[\x{09}-\x{0D}\x{1C}-\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS email, coalesce(TRY_CAST(is_active AS DOUBLE) = 1, false) AS active
    FROM user_export
), k AS (
    SELECT DISTINCT c.module, c.record_id, a.email
    FROM (SELECT DISTINCT module, record_id, trim(regexp_replace(lower(nfc_normalize("user")), '[\x{09}-\x{0D}\x{1C}-\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS name FROM module_collaborators) c
    JOIN a ON a.name = c.name AND a.active
), own AS (SELECT email, count_if(c) AS c, count_if(m) AS m FROM r GROUP BY email),
collab AS (
    SELECT k.email, count_if(r.c) AS c, count_if(r.m) AS m
    FROM k JOIN r ON r.module = k.module AND r.record_id = k.record_id GROUP BY k.email
), f AS (SELECT trim(regexp_replace(lower(nfc_normalize(email)), '[\x{09}-\x{0D}\x{1C}-\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS email, bool_and("0 Entries") AS flagged FROM {{unit_staff_report}} x GROUP BY 1),
known AS (SELECT email, bool_or(active) AS active FROM a GROUP BY email)
SELECT staff.email, CAST(coalesce(own.c, 0) AS BIGINT) AS created, CAST(coalesce(own.m, 0) AS BIGINT) AS modified,
       CAST(coalesce(collab.c, 0) AS BIGINT) AS collab_created, CAST(coalesce(collab.m, 0) AS BIGINT) AS collab_modified,
       f.flagged, CASE WHEN known.active THEN 'active' WHEN known.email IS NOT NULL THEN 'inactive' ELSE 'none' END AS account
FROM staff
LEFT JOIN own ON own.email = staff.email LEFT JOIN collab ON collab.email = staff.email
LEFT JOIN f ON f.email = staff.email LEFT JOIN known ON known.email = staff.email
