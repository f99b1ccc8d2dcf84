-- Requests with an agency and a text.
-- uses: clean_requests, text_feature
SELECT unique_key, file_month, agency, complaint_type_norm, text
FROM clean_requests JOIN text_feature USING (unique_key)
WHERE agency <> '' AND text <> ''
