-- The clean requests of the landed files alone.
-- uses: landed_firsts
SELECT * FROM conformed(landed_firsts, '2025-08-12 19:00:00')
