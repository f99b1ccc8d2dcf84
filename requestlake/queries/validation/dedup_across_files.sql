-- First records of the landed files whose key the raw layer has not claimed.
-- uses: landed_firsts, drop_missing_required
SELECT * FROM landed_firsts ANTI JOIN drop_missing_required USING (unique_key)
