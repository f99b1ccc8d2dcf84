-- The dates of the raw records whose creation date parses.
-- uses: coerce_timestamps
SELECT * FROM coerce_timestamps WHERE created_date IS NOT NULL
