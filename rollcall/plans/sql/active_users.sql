-- Active accounts: is_active equal to 1.
SELECT * FROM user_export WHERE TRY_CAST(is_active AS DOUBLE) = 1
