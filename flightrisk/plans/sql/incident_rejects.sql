-- uses: silver_tables
SELECT * EXCLUDE (rn), 'duplicate_key' AS RejectReason, upper(trim(incident_id, ' ')) AS KeptIncidentId
FROM inc_ranked WHERE rn > 1
UNION ALL
SELECT *, 'blank_key', NULL FROM incident_reports WHERE nullif(trim(incident_id, ' '), '') IS NULL
