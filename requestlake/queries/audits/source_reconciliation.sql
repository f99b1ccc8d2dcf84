-- Each month's portal keys against its landed keys.
-- uses: dated_portal
SELECT file_month, count(offered) AS portal_keys, count(copies) AS landed_keys,
       coalesce(sum(copies - 1), 0)::BIGINT AS repeated_records,
       count(*) FILTER (NOT in_raw) AS never_landed,
       count(*) FILTER (in_raw AND copies IS NULL) AS landed_elsewhere,
       count(*) FILTER (NOT in_portal) AS not_in_portal,
       count(*) = count(*) FILTER (offered AND copies = 1) AS exactly_once
FROM (
    SELECT *, coalesce(unique_key IN (SELECT unique_key FROM raw_requests), false) AS in_raw,
           coalesce(unique_key IN (SELECT unique_key FROM portal_requests), false) AS in_portal
    FROM (SELECT DISTINCT file_month, unique_key, true AS offered FROM dated_portal)
    FULL JOIN (SELECT file_month, unique_key, count(*) AS copies FROM raw_requests GROUP BY ALL)
        USING (file_month, unique_key)
)
WHERE unique_key IS NOT NULL
GROUP BY ALL
