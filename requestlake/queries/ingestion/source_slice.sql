-- One page of an agency's requests of a quarter, newest first.
-- uses: dated_portal
SELECT row_number() OVER (ORDER BY created DESC, unique_key NULLS LAST, row_id) - 1 AS slice_pos,
       row_id, unique_key, created_date, agency, complaint_type, descriptor, borough
FROM dated_portal
WHERE agency = 'TENB' AND created >= '2025-01-01' AND created < '2025-04-01'
QUALIFY slice_pos BETWEEN 20 AND 119
