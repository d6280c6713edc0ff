-- Unit staff rows with both a name and an e-mail.
SELECT * FROM unit_staff_sheet WHERE name IS NOT NULL AND e_mail IS NOT NULL
