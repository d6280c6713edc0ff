-- Unit staff rows without open-position placeholders; name is stripped.
WITH s AS (
    SELECT unit_no, job_class, regexp_replace(name, '^[\x{09}-\x{0D}\x{1C}-\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS name,
           e_mail, fte, start_date, notes
    FROM unit_staff_sheet
)
SELECT * FROM s WHERE name IS NULL OR name NOT IN ('N/A', 'NEW', 'OPEN')
