-- The columns that any usable file of a role has.
SELECT role, array_agg(DISTINCT canonical) AS names
FROM upload_header_mapping JOIN upload_intake_summary USING (file_name)
GROUP BY role
