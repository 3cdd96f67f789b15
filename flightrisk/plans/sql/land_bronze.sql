SELECT 'ref_operator' AS TableName, CAST(count(*) AS BIGINT) AS RowCount FROM ref_operator
UNION ALL SELECT 'ref_airport', count(*) FROM ref_airport
UNION ALL SELECT 'ref_aircraft', count(*) FROM ref_aircraft
UNION ALL SELECT 'incident_reports', count(*) FROM incident_reports
