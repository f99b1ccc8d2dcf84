-- The five newest portal rows, ranked from 1.
-- uses: recent_sample
SELECT (slice_pos + 1)::INTEGER AS sample_rank, * EXCLUDE (slice_pos) FROM recent_sample
