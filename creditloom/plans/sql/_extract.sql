-- The instant at which the loan book was extracted.
SELECT TIMESTAMP '2025-07-01 00:00:00' AS as_of
