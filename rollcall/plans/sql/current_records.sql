-- The current version of every record: the latest by modified, then by the other columns.
SELECT record_id, module, name, reported_by, reported_by_email, unit, activity_date, created, modified, description
FROM module_records
WHERE record_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY module, record_id
    ORDER BY modified DESC NULLS LAST, created DESC NULLS LAST, name DESC NULLS LAST, reported_by DESC NULLS LAST,
        reported_by_email DESC NULLS LAST, unit DESC NULLS LAST, activity_date DESC NULLS LAST, description DESC NULLS LAST
) = 1
