-- Presence, table rows and null rows of every required input column.
SELECT 'module_catalog' AS table_name, 'module' AS column_name, true AS present,
       (SELECT count(*) FROM module_catalog) AS table_rows,
       (SELECT count(*) FROM module_catalog WHERE "module" IS NULL) AS null_rows
UNION ALL
SELECT 'module_catalog' AS table_name, 'label' AS column_name, true AS present,
       (SELECT count(*) FROM module_catalog) AS table_rows,
       (SELECT count(*) FROM module_catalog WHERE "label" IS NULL) AS null_rows
UNION ALL
SELECT 'user_export' AS table_name, 'full_name' AS column_name, true AS present,
       (SELECT count(*) FROM user_export) AS table_rows,
       (SELECT count(*) FROM user_export WHERE "full_name" IS NULL) AS null_rows
UNION ALL
SELECT 'user_export' AS table_name, 'email' AS column_name, true AS present,
       (SELECT count(*) FROM user_export) AS table_rows,
       (SELECT count(*) FROM user_export WHERE "email" IS NULL) AS null_rows
UNION ALL
SELECT 'user_export' AS table_name, 'is_active' AS column_name, true AS present,
       (SELECT count(*) FROM user_export) AS table_rows,
       (SELECT count(*) FROM user_export WHERE "is_active" IS NULL) AS null_rows
UNION ALL
SELECT 'unit_staff_sheet' AS table_name, 'unit_no' AS column_name, true AS present,
       (SELECT count(*) FROM unit_staff_sheet) AS table_rows,
       (SELECT count(*) FROM unit_staff_sheet WHERE "unit_no" IS NULL) AS null_rows
UNION ALL
SELECT 'unit_staff_sheet' AS table_name, 'job_class' AS column_name, true AS present,
       (SELECT count(*) FROM unit_staff_sheet) AS table_rows,
       (SELECT count(*) FROM unit_staff_sheet WHERE "job_class" IS NULL) AS null_rows
UNION ALL
SELECT 'unit_staff_sheet' AS table_name, 'name' AS column_name, true AS present,
       (SELECT count(*) FROM unit_staff_sheet) AS table_rows,
       (SELECT count(*) FROM unit_staff_sheet WHERE "name" IS NULL) AS null_rows
UNION ALL
SELECT 'unit_staff_sheet' AS table_name, 'e_mail' AS column_name, true AS present,
       (SELECT count(*) FROM unit_staff_sheet) AS table_rows,
       (SELECT count(*) FROM unit_staff_sheet WHERE "e_mail" IS NULL) AS null_rows
UNION ALL
SELECT 'name_staff_sheet' AS table_name, 'last_name' AS column_name, true AS present,
       (SELECT count(*) FROM name_staff_sheet) AS table_rows,
       (SELECT count(*) FROM name_staff_sheet WHERE "last_name" IS NULL) AS null_rows
UNION ALL
SELECT 'name_staff_sheet' AS table_name, 'first_name' AS column_name, true AS present,
       (SELECT count(*) FROM name_staff_sheet) AS table_rows,
       (SELECT count(*) FROM name_staff_sheet WHERE "first_name" IS NULL) AS null_rows
UNION ALL
SELECT 'name_staff_sheet' AS table_name, 'email_address' AS column_name, true AS present,
       (SELECT count(*) FROM name_staff_sheet) AS table_rows,
       (SELECT count(*) FROM name_staff_sheet WHERE "email_address" IS NULL) AS null_rows
UNION ALL
SELECT 'module_records' AS table_name, 'module' AS column_name, true AS present,
       (SELECT count(*) FROM module_records) AS table_rows,
       (SELECT count(*) FROM module_records WHERE "module" IS NULL) AS null_rows
UNION ALL
SELECT 'module_records' AS table_name, 'record_id' AS column_name, true AS present,
       (SELECT count(*) FROM module_records) AS table_rows,
       (SELECT count(*) FROM module_records WHERE "record_id" IS NULL) AS null_rows
UNION ALL
SELECT 'module_records' AS table_name, 'reported_by_email' AS column_name, true AS present,
       (SELECT count(*) FROM module_records) AS table_rows,
       (SELECT count(*) FROM module_records WHERE "reported_by_email" IS NULL) AS null_rows
UNION ALL
SELECT 'module_records' AS table_name, 'created' AS column_name, true AS present,
       (SELECT count(*) FROM module_records) AS table_rows,
       (SELECT count(*) FROM module_records WHERE "created" IS NULL) AS null_rows
UNION ALL
SELECT 'module_records' AS table_name, 'modified' AS column_name, true AS present,
       (SELECT count(*) FROM module_records) AS table_rows,
       (SELECT count(*) FROM module_records WHERE "modified" IS NULL) AS null_rows
UNION ALL
SELECT 'module_collaborators' AS table_name, 'module' AS column_name, true AS present,
       (SELECT count(*) FROM module_collaborators) AS table_rows,
       (SELECT count(*) FROM module_collaborators WHERE "module" IS NULL) AS null_rows
UNION ALL
SELECT 'module_collaborators' AS table_name, 'record_id' AS column_name, true AS present,
       (SELECT count(*) FROM module_collaborators) AS table_rows,
       (SELECT count(*) FROM module_collaborators WHERE "record_id" IS NULL) AS null_rows
UNION ALL
SELECT 'module_collaborators' AS table_name, 'user' AS column_name, true AS present,
       (SELECT count(*) FROM module_collaborators) AS table_rows,
       (SELECT count(*) FROM module_collaborators WHERE "user" IS NULL) AS null_rows
