-- Reporter e-mails whose stripped, lower-cased form differs from how they are stored.
WITH e AS (
    SELECT reported_by_email AS email,
           lower(regexp_replace(reported_by_email, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS canonical,
           count(record_id) AS records
    FROM module_records WHERE reported_by_email IS NOT NULL
    GROUP BY reported_by_email
), roster AS (
    SELECT lower(regexp_replace(email, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS canonical FROM {{unit_roster}}
    UNION
    SELECT lower(regexp_replace(email, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS canonical FROM {{name_roster}}
)
SELECT email, canonical, CAST(records AS BIGINT) AS records,
       canonical IN (SELECT canonical FROM roster) AS on_roster
FROM e WHERE canonical <> email
