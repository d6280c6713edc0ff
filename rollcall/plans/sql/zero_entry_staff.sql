-- People either agency's report flags for no activity in the window.
SELECT 'unit' AS agency, "Name" AS name, "email" AS email,
       "Total Entries Created YTD" AS created_ytd, "Total Entries Collaborated Created YTD" AS collab_created_ytd
FROM {{unit_staff_report}} WHERE "0 Entries"
UNION ALL
SELECT 'name' AS agency, "Name" AS name, "Email" AS email,
       "Total Entries Created YTD" AS created_ytd, "Total Entries Collaborated Created YTD" AS collab_created_ytd
FROM {{name_staff_report}} WHERE "0 Entries"
