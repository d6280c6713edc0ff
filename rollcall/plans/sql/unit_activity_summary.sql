-- Per office of the unit report: rows, rows without window activity and summed totals.
SELECT "Unit #" AS unit,
       CAST(count(*) AS BIGINT) AS staff_rows,
       CAST(count_if("0 Entries") AS BIGINT) AS zero_entry_rows,
       CAST(sum("Total Entries Created Oct-2026") AS BIGINT) AS created,
       CAST(sum("Total Entries Modified Oct-2026") AS BIGINT) AS modified,
       CAST(sum("Total Entries Created YTD") AS BIGINT) AS created_ytd,
       CAST(sum("Total Entries Collaborated Created Oct-2026") AS BIGINT) AS collab_created,
       CAST(sum("Total Entries Collaborated Modified Oct-2026") AS BIGINT) AS collab_modified,
       CAST(sum("Total Entries Collaborated Created YTD") AS BIGINT) AS collab_created_ytd
FROM {{unit_staff_report}}
GROUP BY "Unit #"
