-- uses: silver_tables star_tables
keys AS (
  SELECT 'RefOperator' AS TableName, 'OperatorCode' AS ColumnName, upper(rtrim(OperatorCode, ' ')) AS KeyValue FROM silver_operator
  UNION ALL
  SELECT 'RefAirport' AS TableName, 'AirportCode' AS ColumnName, upper(rtrim(AirportCode, ' ')) AS KeyValue FROM silver_airport
  UNION ALL
  SELECT 'RefAircraft' AS TableName, 'AircraftRegistration' AS ColumnName, upper(rtrim(AircraftRegistration, ' ')) AS KeyValue FROM silver_aircraft
  UNION ALL
  SELECT 'IncidentReports' AS TableName, 'IncidentId' AS ColumnName, upper(rtrim(IncidentId, ' ')) AS KeyValue FROM silver_incidents
  UNION ALL
  SELECT 'DimDate' AS TableName, 'DateKey' AS ColumnName, CAST(DateKey AS VARCHAR) AS KeyValue FROM dim_date
  UNION ALL
  SELECT 'DimDate' AS TableName, 'Date' AS ColumnName, strftime(Date, '%Y-%m-%d') AS KeyValue FROM dim_date
  UNION ALL
  SELECT 'DimAirport' AS TableName, 'AirportKey' AS ColumnName, CAST(AirportKey AS VARCHAR) AS KeyValue FROM dim_airport
  UNION ALL
  SELECT 'DimAirport' AS TableName, 'AirportCode' AS ColumnName, upper(rtrim(AirportCode, ' ')) AS KeyValue FROM dim_airport
  UNION ALL
  SELECT 'DimOperator' AS TableName, 'OperatorKey' AS ColumnName, CAST(OperatorKey AS VARCHAR) AS KeyValue FROM dim_operator
  UNION ALL
  SELECT 'DimOperator' AS TableName, 'OperatorCode' AS ColumnName, upper(rtrim(OperatorCode, ' ')) AS KeyValue FROM dim_operator
  UNION ALL
  SELECT 'DimAircraft' AS TableName, 'AircraftKey' AS ColumnName, CAST(AircraftKey AS VARCHAR) AS KeyValue FROM dim_aircraft
  UNION ALL
  SELECT 'DimAircraft' AS TableName, 'AircraftRegistration' AS ColumnName, upper(rtrim(AircraftRegistration, ' ')) AS KeyValue FROM dim_aircraft
  UNION ALL
  SELECT 'DimEventType' AS TableName, 'EventTypeKey' AS ColumnName, CAST(EventTypeKey AS VARCHAR) AS KeyValue FROM dim_event_type
  UNION ALL
  SELECT 'DimEventType' AS TableName, 'EventType' AS ColumnName, upper(rtrim(EventType, ' ')) AS KeyValue FROM dim_event_type
  UNION ALL
  SELECT 'DimSeverity' AS TableName, 'SeverityKey' AS ColumnName, CAST(SeverityKey AS VARCHAR) AS KeyValue FROM dim_severity
  UNION ALL
  SELECT 'DimSeverity' AS TableName, 'SeverityLevel' AS ColumnName, upper(rtrim(SeverityLevel, ' ')) AS KeyValue FROM dim_severity
  UNION ALL
  SELECT 'DimPhaseOfFlight' AS TableName, 'PhaseOfFlightKey' AS ColumnName, CAST(PhaseOfFlightKey AS VARCHAR) AS KeyValue FROM dim_phase_of_flight
  UNION ALL
  SELECT 'DimPhaseOfFlight' AS TableName, 'PhaseOfFlight' AS ColumnName, upper(rtrim(PhaseOfFlight, ' ')) AS KeyValue FROM dim_phase_of_flight
  UNION ALL
  SELECT 'DimAircraftDamageLevel' AS TableName, 'AircraftDamageLevelKey' AS ColumnName, CAST(AircraftDamageLevelKey AS VARCHAR) AS KeyValue FROM dim_damage_level
  UNION ALL
  SELECT 'DimAircraftDamageLevel' AS TableName, 'AircraftDamageLevel' AS ColumnName, upper(rtrim(AircraftDamageLevel, ' ')) AS KeyValue FROM dim_damage_level
  UNION ALL
  SELECT 'DimWeatherCondition' AS TableName, 'WeatherConditionKey' AS ColumnName, CAST(WeatherConditionKey AS VARCHAR) AS KeyValue FROM dim_weather
  UNION ALL
  SELECT 'DimWeatherCondition' AS TableName, 'WeatherCondition' AS ColumnName, upper(rtrim(WeatherCondition, ' ')) AS KeyValue FROM dim_weather
  UNION ALL
  SELECT 'DimReportedBy' AS TableName, 'ReportedByKey' AS ColumnName, CAST(ReportedByKey AS VARCHAR) AS KeyValue FROM dim_reported_by
  UNION ALL
  SELECT 'DimReportedBy' AS TableName, 'ReportedBy' AS ColumnName, upper(rtrim(ReportedBy, ' ')) AS KeyValue FROM dim_reported_by
  UNION ALL
  SELECT 'DimInvestigationStatus' AS TableName, 'InvestigationStatusKey' AS ColumnName, CAST(InvestigationStatusKey AS VARCHAR) AS KeyValue FROM dim_investigation_status
  UNION ALL
  SELECT 'DimInvestigationStatus' AS TableName, 'InvestigationStatus' AS ColumnName, upper(rtrim(InvestigationStatus, ' ')) AS KeyValue FROM dim_investigation_status
  UNION ALL
  SELECT 'FactIncidents' AS TableName, 'IncidentId' AS ColumnName, upper(rtrim(IncidentId, ' ')) AS KeyValue FROM fact_incidents
  UNION ALL
  SELECT 'run_log' AS TableName, 'RunId' AS ColumnName, CAST(RunId AS VARCHAR) AS KeyValue FROM run_log
  UNION ALL
  SELECT 'step_log' AS TableName, 'StepLogId' AS ColumnName, CAST(StepLogId AS VARCHAR) AS KeyValue FROM step_log
  UNION ALL
  SELECT 'step_table_count_log' AS TableName, 'CountLogId' AS ColumnName, CAST(CountLogId AS VARCHAR) AS KeyValue FROM step_table_count_log
)
SELECT TableName, ColumnName, KeyValue, CAST(count(*) AS BIGINT) AS IssueCount
FROM keys GROUP BY 1, 2, 3 HAVING count(*) > 1 OR KeyValue IS NULL
