-- Display width of every unit report column: 1 + longest value or header.
WITH rep AS (SELECT * FROM {{unit_staff_report}})
SELECT 1 AS position, 'Unit #' AS column_name,
       CAST(1 + greatest(6, coalesce(max(length(CAST("Unit #" AS VARCHAR))), 0)) AS INTEGER) AS width FROM rep
UNION ALL
SELECT 2 AS position, 'Job Class' AS column_name,
       CAST(1 + greatest(9, coalesce(max(length(CAST("Job Class" AS VARCHAR))), 0)) AS INTEGER) AS width FROM rep
UNION ALL
SELECT 3 AS position, '0 Entries' AS column_name,
       CAST(1 + greatest(9, coalesce(max(length(CAST("0 Entries" AS VARCHAR))), 0)) AS INTEGER) AS width FROM rep
UNION ALL
SELECT 4 AS position, 'Name' AS column_name,
       CAST(1 + greatest(4, coalesce(max(length(CAST("Name" AS VARCHAR))), 0)) AS INTEGER) AS width FROM rep
UNION ALL
SELECT 5 AS position, 'email' AS column_name,
       CAST(1 + greatest(5, coalesce(max(length(CAST("email" AS VARCHAR))), 0)) AS INTEGER) AS width FROM rep
UNION ALL
SELECT 6 AS position, 'Total Entries Created Oct-2026' AS column_name,
       CAST(1 + greatest(30, coalesce(max(length(CAST("Total Entries Created Oct-2026" AS VARCHAR))), 0)) AS INTEGER) AS width FROM rep
UNION ALL
SELECT 7 AS position, 'Total Entries Modified Oct-2026' AS column_name,
       CAST(1 + greatest(31, coalesce(max(length(CAST("Total Entries Modified Oct-2026" AS VARCHAR))), 0)) AS INTEGER) AS width FROM rep
UNION ALL
SELECT 8 AS position, 'Total Entries Created YTD' AS column_name,
       CAST(1 + greatest(25, coalesce(max(length(CAST("Total Entries Created YTD" AS VARCHAR))), 0)) AS INTEGER) AS width FROM rep
UNION ALL
SELECT 9 AS position, 'Total Entries Collaborated Created Oct-2026' AS column_name,
       CAST(1 + greatest(43, coalesce(max(length(CAST("Total Entries Collaborated Created Oct-2026" AS VARCHAR))), 0)) AS INTEGER) AS width FROM rep
UNION ALL
SELECT 10 AS position, 'Total Entries Collaborated Modified Oct-2026' AS column_name,
       CAST(1 + greatest(44, coalesce(max(length(CAST("Total Entries Collaborated Modified Oct-2026" AS VARCHAR))), 0)) AS INTEGER) AS width FROM rep
UNION ALL
SELECT 11 AS position, 'Total Entries Collaborated Created YTD' AS column_name,
       CAST(1 + greatest(38, coalesce(max(length(CAST("Total Entries Collaborated Created YTD" AS VARCHAR))), 0)) AS INTEGER) AS width FROM rep
UNION ALL
SELECT 12 AS position, 'Program Activities Created Oct-2026' AS column_name,
       CAST(1 + greatest(35, coalesce(max(length(CAST("Program Activities Created Oct-2026" AS VARCHAR))), 0)) AS INTEGER) AS width FROM rep
UNION ALL
SELECT 13 AS position, 'Program Activities Modified Oct-2026' AS column_name,
       CAST(1 + greatest(36, coalesce(max(length(CAST("Program Activities Modified Oct-2026" AS VARCHAR))), 0)) AS INTEGER) AS width FROM rep
UNION ALL
SELECT 14 AS position, 'Program Activities Created YTD' AS column_name,
       CAST(1 + greatest(30, coalesce(max(length(CAST("Program Activities Created YTD" AS VARCHAR))), 0)) AS INTEGER) AS width FROM rep
UNION ALL
SELECT 15 AS position, 'Program Activities Collaborated Created Oct-2026' AS column_name,
       CAST(1 + greatest(48, coalesce(max(length(CAST("Program Activities Collaborated Created Oct-2026" AS VARCHAR))), 0)) AS INTEGER) AS width FROM rep
UNION ALL
SELECT 16 AS position, 'Program Activities Collaborated Modified Oct-2026' AS column_name,
       CAST(1 + greatest(49, coalesce(max(length(CAST("Program Activities Collaborated Modified Oct-2026" AS VARCHAR))), 0)) AS INTEGER) AS width FROM rep
UNION ALL
SELECT 17 AS position, 'Program Activities Collaborated Created YTD' AS column_name,
       CAST(1 + greatest(43, coalesce(max(length(CAST("Program Activities Collaborated Created YTD" AS VARCHAR))), 0)) AS INTEGER) AS width FROM rep
UNION ALL
SELECT 18 AS position, 'Indirect Activities Created Oct-2026' AS column_name,
       CAST(1 + greatest(36, coalesce(max(length(CAST("Indirect Activities Created Oct-2026" AS VARCHAR))), 0)) AS INTEGER) AS width FROM rep
UNION ALL
SELECT 19 AS position, 'Indirect Activities Modified Oct-2026' AS column_name,
       CAST(1 + greatest(37, coalesce(max(length(CAST("Indirect Activities Modified Oct-2026" AS VARCHAR))), 0)) AS INTEGER) AS width FROM rep
UNION ALL
SELECT 20 AS position, 'Indirect Activities Created YTD' AS column_name,
       CAST(1 + greatest(31, coalesce(max(length(CAST("Indirect Activities Created YTD" AS VARCHAR))), 0)) AS INTEGER) AS width FROM rep
UNION ALL
SELECT 21 AS position, 'Indirect Activities Collaborated Created Oct-2026' AS column_name,
       CAST(1 + greatest(49, coalesce(max(length(CAST("Indirect Activities Collaborated Created Oct-2026" AS VARCHAR))), 0)) AS INTEGER) AS width FROM rep
UNION ALL
SELECT 22 AS position, 'Indirect Activities Collaborated Modified Oct-2026' AS column_name,
       CAST(1 + greatest(50, coalesce(max(length(CAST("Indirect Activities Collaborated Modified Oct-2026" AS VARCHAR))), 0)) AS INTEGER) AS width FROM rep
UNION ALL
SELECT 23 AS position, 'Indirect Activities Collaborated Created YTD' AS column_name,
       CAST(1 + greatest(44, coalesce(max(length(CAST("Indirect Activities Collaborated Created YTD" AS VARCHAR))), 0)) AS INTEGER) AS width FROM rep
UNION ALL
SELECT 24 AS position, 'Coalitions Created Oct-2026' AS column_name,
       CAST(1 + greatest(27, coalesce(max(length(CAST("Coalitions Created Oct-2026" AS VARCHAR))), 0)) AS INTEGER) AS width FROM rep
UNION ALL
SELECT 25 AS position, 'Coalitions Modified Oct-2026' AS column_name,
       CAST(1 + greatest(28, coalesce(max(length(CAST("Coalitions Modified Oct-2026" AS VARCHAR))), 0)) AS INTEGER) AS width FROM rep
UNION ALL
SELECT 26 AS position, 'Coalitions Created YTD' AS column_name,
       CAST(1 + greatest(22, coalesce(max(length(CAST("Coalitions Created YTD" AS VARCHAR))), 0)) AS INTEGER) AS width FROM rep
UNION ALL
SELECT 27 AS position, 'Coalitions Collaborated Created Oct-2026' AS column_name,
       CAST(1 + greatest(40, coalesce(max(length(CAST("Coalitions Collaborated Created Oct-2026" AS VARCHAR))), 0)) AS INTEGER) AS width FROM rep
UNION ALL
SELECT 28 AS position, 'Coalitions Collaborated Modified Oct-2026' AS column_name,
       CAST(1 + greatest(41, coalesce(max(length(CAST("Coalitions Collaborated Modified Oct-2026" AS VARCHAR))), 0)) AS INTEGER) AS width FROM rep
UNION ALL
SELECT 29 AS position, 'Coalitions Collaborated Created YTD' AS column_name,
       CAST(1 + greatest(35, coalesce(max(length(CAST("Coalitions Collaborated Created YTD" AS VARCHAR))), 0)) AS INTEGER) AS width FROM rep
UNION ALL
SELECT 30 AS position, 'Partnerships Created Oct-2026' AS column_name,
       CAST(1 + greatest(29, coalesce(max(length(CAST("Partnerships Created Oct-2026" AS VARCHAR))), 0)) AS INTEGER) AS width FROM rep
UNION ALL
SELECT 31 AS position, 'Partnerships Modified Oct-2026' AS column_name,
       CAST(1 + greatest(30, coalesce(max(length(CAST("Partnerships Modified Oct-2026" AS VARCHAR))), 0)) AS INTEGER) AS width FROM rep
UNION ALL
SELECT 32 AS position, 'Partnerships Created YTD' AS column_name,
       CAST(1 + greatest(24, coalesce(max(length(CAST("Partnerships Created YTD" AS VARCHAR))), 0)) AS INTEGER) AS width FROM rep
UNION ALL
SELECT 33 AS position, 'Partnerships Collaborated Created Oct-2026' AS column_name,
       CAST(1 + greatest(42, coalesce(max(length(CAST("Partnerships Collaborated Created Oct-2026" AS VARCHAR))), 0)) AS INTEGER) AS width FROM rep
UNION ALL
SELECT 34 AS position, 'Partnerships Collaborated Modified Oct-2026' AS column_name,
       CAST(1 + greatest(43, coalesce(max(length(CAST("Partnerships Collaborated Modified Oct-2026" AS VARCHAR))), 0)) AS INTEGER) AS width FROM rep
UNION ALL
SELECT 35 AS position, 'Partnerships Collaborated Created YTD' AS column_name,
       CAST(1 + greatest(37, coalesce(max(length(CAST("Partnerships Collaborated Created YTD" AS VARCHAR))), 0)) AS INTEGER) AS width FROM rep
UNION ALL
SELECT 36 AS position, 'PSE Created Oct-2026' AS column_name,
       CAST(1 + greatest(20, coalesce(max(length(CAST("PSE Created Oct-2026" AS VARCHAR))), 0)) AS INTEGER) AS width FROM rep
UNION ALL
SELECT 37 AS position, 'PSE Modified Oct-2026' AS column_name,
       CAST(1 + greatest(21, coalesce(max(length(CAST("PSE Modified Oct-2026" AS VARCHAR))), 0)) AS INTEGER) AS width FROM rep
UNION ALL
SELECT 38 AS position, 'PSE Created YTD' AS column_name,
       CAST(1 + greatest(15, coalesce(max(length(CAST("PSE Created YTD" AS VARCHAR))), 0)) AS INTEGER) AS width FROM rep
UNION ALL
SELECT 39 AS position, 'PSE Collaborated Created Oct-2026' AS column_name,
       CAST(1 + greatest(33, coalesce(max(length(CAST("PSE Collaborated Created Oct-2026" AS VARCHAR))), 0)) AS INTEGER) AS width FROM rep
UNION ALL
SELECT 40 AS position, 'PSE Collaborated Modified Oct-2026' AS column_name,
       CAST(1 + greatest(34, coalesce(max(length(CAST("PSE Collaborated Modified Oct-2026" AS VARCHAR))), 0)) AS INTEGER) AS width FROM rep
UNION ALL
SELECT 41 AS position, 'PSE Collaborated Created YTD' AS column_name,
       CAST(1 + greatest(28, coalesce(max(length(CAST("PSE Collaborated Created YTD" AS VARCHAR))), 0)) AS INTEGER) AS width FROM rep
UNION ALL
SELECT 42 AS position, 'Success Stories Created Oct-2026' AS column_name,
       CAST(1 + greatest(32, coalesce(max(length(CAST("Success Stories Created Oct-2026" AS VARCHAR))), 0)) AS INTEGER) AS width FROM rep
UNION ALL
SELECT 43 AS position, 'Success Stories Modified Oct-2026' AS column_name,
       CAST(1 + greatest(33, coalesce(max(length(CAST("Success Stories Modified Oct-2026" AS VARCHAR))), 0)) AS INTEGER) AS width FROM rep
UNION ALL
SELECT 44 AS position, 'Success Stories Created YTD' AS column_name,
       CAST(1 + greatest(27, coalesce(max(length(CAST("Success Stories Created YTD" AS VARCHAR))), 0)) AS INTEGER) AS width FROM rep
UNION ALL
SELECT 45 AS position, 'Success Stories Collaborated Created Oct-2026' AS column_name,
       CAST(1 + greatest(45, coalesce(max(length(CAST("Success Stories Collaborated Created Oct-2026" AS VARCHAR))), 0)) AS INTEGER) AS width FROM rep
UNION ALL
SELECT 46 AS position, 'Success Stories Collaborated Modified Oct-2026' AS column_name,
       CAST(1 + greatest(46, coalesce(max(length(CAST("Success Stories Collaborated Modified Oct-2026" AS VARCHAR))), 0)) AS INTEGER) AS width FROM rep
UNION ALL
SELECT 47 AS position, 'Success Stories Collaborated Created YTD' AS column_name,
       CAST(1 + greatest(40, coalesce(max(length(CAST("Success Stories Collaborated Created YTD" AS VARCHAR))), 0)) AS INTEGER) AS width FROM rep
