-- uses: silver_tables update_tables
SELECT * FROM silver_updates
UNION ALL
SELECT * FROM silver_incidents o WHERE NOT EXISTS (SELECT 1 FROM silver_updates n WHERE n.IncidentId = o.IncidentId)
