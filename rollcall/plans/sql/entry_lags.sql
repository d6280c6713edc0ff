-- Every record's lag in days from activity to entry, for records with an id and both dates.
SELECT module, datediff('day', activity_date, CAST(created AS DATE)) AS lag
FROM module_records
WHERE record_id IS NOT NULL AND activity_date IS NOT NULL AND created IS NOT NULL
