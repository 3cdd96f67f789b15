-- uses: silver_tables star_tables
keys AS (
  SELECT 'DimDate' AS TableName, CAST(DateKey AS VARCHAR) AS KeyValue FROM dim_date
  UNION ALL SELECT 'DimAirport', CAST(AirportKey AS VARCHAR) FROM dim_airport
  UNION ALL SELECT 'DimOperator', CAST(OperatorKey AS VARCHAR) FROM dim_operator
  UNION ALL SELECT 'DimAircraft', CAST(AircraftKey AS VARCHAR) FROM dim_aircraft
  UNION ALL SELECT 'DimEventType', CAST(EventTypeKey AS VARCHAR) FROM dim_event_type
  UNION ALL SELECT 'DimSeverity', CAST(SeverityKey AS VARCHAR) FROM dim_severity
  UNION ALL SELECT 'DimPhaseOfFlight', CAST(PhaseOfFlightKey AS VARCHAR) FROM dim_phase_of_flight
  UNION ALL SELECT 'DimAircraftDamageLevel', CAST(AircraftDamageLevelKey AS VARCHAR) FROM dim_damage_level
  UNION ALL SELECT 'DimWeatherCondition', CAST(WeatherConditionKey AS VARCHAR) FROM dim_weather
  UNION ALL SELECT 'DimReportedBy', CAST(ReportedByKey AS VARCHAR) FROM dim_reported_by
  UNION ALL SELECT 'DimInvestigationStatus', CAST(InvestigationStatusKey AS VARCHAR) FROM dim_investigation_status
)
SELECT 'duplicate_or_null_key' AS CheckName, TableName, KeyValue, CAST(count(*) AS BIGINT) AS IssueCount
FROM keys GROUP BY TableName, KeyValue HAVING count(*) > 1 OR KeyValue IS NULL
