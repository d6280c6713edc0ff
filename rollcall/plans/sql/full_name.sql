-- First name, space, last name, each as stored; a missing part is written 'nan'.
SELECT first_name, last_name, coalesce(first_name, 'nan') || ' ' || coalesce(last_name, 'nan') AS full_name
FROM name_staff_sheet
