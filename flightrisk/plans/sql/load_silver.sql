-- uses: silver_tables
SELECT 'RefOperator' AS TableName, CAST(count(*) AS BIGINT) AS RowCount FROM silver_operator
UNION ALL SELECT 'RefAirport', count(*) FROM silver_airport
UNION ALL SELECT 'RefAircraft', count(*) FROM silver_aircraft
UNION ALL SELECT 'IncidentReports', count(*) FROM silver_incidents
