-- The name staff sheet with email_address renamed to email.
SELECT last_name, first_name, email_address AS email, title, site FROM name_staff_sheet
