-- The unit staff sheet reduced to the report's four columns.
SELECT unit_no, job_class, name, e_mail FROM unit_staff_sheet
