-- Record timestamps reduced to calendar dates.
SELECT module, record_id, CAST(created AS DATE) AS created_date, CAST(modified AS DATE) AS modified_date
FROM module_records
