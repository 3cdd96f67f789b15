-- uses: silver_tables star_tables
SELECT 'DimDate' AS TableName, CAST(count(*) AS BIGINT) AS RowCount FROM dim_date
UNION ALL SELECT 'DimAirport', count(*) FROM dim_airport
UNION ALL SELECT 'DimOperator', count(*) FROM dim_operator
UNION ALL SELECT 'DimAircraft', count(*) FROM dim_aircraft
UNION ALL SELECT 'DimEventType', count(*) FROM dim_event_type
UNION ALL SELECT 'DimSeverity', count(*) FROM dim_severity
UNION ALL SELECT 'DimPhaseOfFlight', count(*) FROM dim_phase_of_flight
UNION ALL SELECT 'DimAircraftDamageLevel', count(*) FROM dim_damage_level
UNION ALL SELECT 'DimWeatherCondition', count(*) FROM dim_weather
UNION ALL SELECT 'DimReportedBy', count(*) FROM dim_reported_by
UNION ALL SELECT 'DimInvestigationStatus', count(*) FROM dim_investigation_status
UNION ALL SELECT 'FactIncidents', count(*) FROM fact_incidents
