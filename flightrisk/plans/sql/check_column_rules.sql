-- uses: silver_tables star_tables
counts AS (
  SELECT 'RefOperator' AS TableName, 'OperatorCode' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE OperatorCode IS NULL) AS n FROM silver_operator
  UNION ALL
  SELECT 'RefOperator' AS TableName, 'OperatorCode' AS ColumnName, 'max_length' AS RuleName, count(*) FILTER (WHERE length(OperatorCode) > 10) AS n FROM silver_operator
  UNION ALL
  SELECT 'RefOperator' AS TableName, 'OperatorName' AS ColumnName, 'max_length' AS RuleName, count(*) FILTER (WHERE length(OperatorName) > 255) AS n FROM silver_operator
  UNION ALL
  SELECT 'RefOperator' AS TableName, 'OperatorType' AS ColumnName, 'max_length' AS RuleName, count(*) FILTER (WHERE length(OperatorType) > 50) AS n FROM silver_operator
  UNION ALL
  SELECT 'RefOperator' AS TableName, 'Country' AS ColumnName, 'max_length' AS RuleName, count(*) FILTER (WHERE length(Country) > 100) AS n FROM silver_operator
  UNION ALL
  SELECT 'RefOperator' AS TableName, 'Alliance' AS ColumnName, 'max_length' AS RuleName, count(*) FILTER (WHERE length(Alliance) > 50) AS n FROM silver_operator
  UNION ALL
  SELECT 'RefAirport' AS TableName, 'AirportCode' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE AirportCode IS NULL) AS n FROM silver_airport
  UNION ALL
  SELECT 'RefAirport' AS TableName, 'AirportCode' AS ColumnName, 'max_length' AS RuleName, count(*) FILTER (WHERE length(AirportCode) > 10) AS n FROM silver_airport
  UNION ALL
  SELECT 'RefAirport' AS TableName, 'IataCode' AS ColumnName, 'max_length' AS RuleName, count(*) FILTER (WHERE length(IataCode) > 10) AS n FROM silver_airport
  UNION ALL
  SELECT 'RefAirport' AS TableName, 'AirportName' AS ColumnName, 'max_length' AS RuleName, count(*) FILTER (WHERE length(AirportName) > 255) AS n FROM silver_airport
  UNION ALL
  SELECT 'RefAirport' AS TableName, 'City' AS ColumnName, 'max_length' AS RuleName, count(*) FILTER (WHERE length(City) > 100) AS n FROM silver_airport
  UNION ALL
  SELECT 'RefAirport' AS TableName, 'StateProvince' AS ColumnName, 'max_length' AS RuleName, count(*) FILTER (WHERE length(StateProvince) > 100) AS n FROM silver_airport
  UNION ALL
  SELECT 'RefAirport' AS TableName, 'Country' AS ColumnName, 'max_length' AS RuleName, count(*) FILTER (WHERE length(Country) > 100) AS n FROM silver_airport
  UNION ALL
  SELECT 'RefAirport' AS TableName, 'Region' AS ColumnName, 'max_length' AS RuleName, count(*) FILTER (WHERE length(Region) > 50) AS n FROM silver_airport
  UNION ALL
  SELECT 'RefAirport' AS TableName, 'AirportType' AS ColumnName, 'max_length' AS RuleName, count(*) FILTER (WHERE length(AirportType) > 50) AS n FROM silver_airport
  UNION ALL
  SELECT 'RefAircraft' AS TableName, 'AircraftRegistration' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE AircraftRegistration IS NULL) AS n FROM silver_aircraft
  UNION ALL
  SELECT 'RefAircraft' AS TableName, 'AircraftRegistration' AS ColumnName, 'max_length' AS RuleName, count(*) FILTER (WHERE length(AircraftRegistration) > 20) AS n FROM silver_aircraft
  UNION ALL
  SELECT 'RefAircraft' AS TableName, 'AircraftTypeCode' AS ColumnName, 'max_length' AS RuleName, count(*) FILTER (WHERE length(AircraftTypeCode) > 10) AS n FROM silver_aircraft
  UNION ALL
  SELECT 'RefAircraft' AS TableName, 'Manufacturer' AS ColumnName, 'max_length' AS RuleName, count(*) FILTER (WHERE length(Manufacturer) > 100) AS n FROM silver_aircraft
  UNION ALL
  SELECT 'RefAircraft' AS TableName, 'Model' AS ColumnName, 'max_length' AS RuleName, count(*) FILTER (WHERE length(Model) > 100) AS n FROM silver_aircraft
  UNION ALL
  SELECT 'RefAircraft' AS TableName, 'OperatorCode' AS ColumnName, 'max_length' AS RuleName, count(*) FILTER (WHERE length(OperatorCode) > 10) AS n FROM silver_aircraft
  UNION ALL
  SELECT 'RefAircraft' AS TableName, 'EngineType' AS ColumnName, 'max_length' AS RuleName, count(*) FILTER (WHERE length(EngineType) > 50) AS n FROM silver_aircraft
  UNION ALL
  SELECT 'RefAircraft' AS TableName, 'AircraftCategory' AS ColumnName, 'max_length' AS RuleName, count(*) FILTER (WHERE length(AircraftCategory) > 50) AS n FROM silver_aircraft
  UNION ALL
  SELECT 'IncidentReports' AS TableName, 'IncidentId' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE IncidentId IS NULL) AS n FROM silver_incidents
  UNION ALL
  SELECT 'IncidentReports' AS TableName, 'IncidentId' AS ColumnName, 'max_length' AS RuleName, count(*) FILTER (WHERE length(IncidentId) > 50) AS n FROM silver_incidents
  UNION ALL
  SELECT 'IncidentReports' AS TableName, 'ReportNumber' AS ColumnName, 'max_length' AS RuleName, count(*) FILTER (WHERE length(ReportNumber) > 50) AS n FROM silver_incidents
  UNION ALL
  SELECT 'IncidentReports' AS TableName, 'AirportCode' AS ColumnName, 'max_length' AS RuleName, count(*) FILTER (WHERE length(AirportCode) > 10) AS n FROM silver_incidents
  UNION ALL
  SELECT 'IncidentReports' AS TableName, 'OperatorCode' AS ColumnName, 'max_length' AS RuleName, count(*) FILTER (WHERE length(OperatorCode) > 10) AS n FROM silver_incidents
  UNION ALL
  SELECT 'IncidentReports' AS TableName, 'AircraftRegistration' AS ColumnName, 'max_length' AS RuleName, count(*) FILTER (WHERE length(AircraftRegistration) > 20) AS n FROM silver_incidents
  UNION ALL
  SELECT 'IncidentReports' AS TableName, 'AircraftTypeCode' AS ColumnName, 'max_length' AS RuleName, count(*) FILTER (WHERE length(AircraftTypeCode) > 10) AS n FROM silver_incidents
  UNION ALL
  SELECT 'IncidentReports' AS TableName, 'FlightNumber' AS ColumnName, 'max_length' AS RuleName, count(*) FILTER (WHERE length(FlightNumber) > 20) AS n FROM silver_incidents
  UNION ALL
  SELECT 'IncidentReports' AS TableName, 'PhaseOfFlight' AS ColumnName, 'max_length' AS RuleName, count(*) FILTER (WHERE length(PhaseOfFlight) > 50) AS n FROM silver_incidents
  UNION ALL
  SELECT 'IncidentReports' AS TableName, 'EventType' AS ColumnName, 'max_length' AS RuleName, count(*) FILTER (WHERE length(EventType) > 100) AS n FROM silver_incidents
  UNION ALL
  SELECT 'IncidentReports' AS TableName, 'SeverityLevel' AS ColumnName, 'max_length' AS RuleName, count(*) FILTER (WHERE length(SeverityLevel) > 50) AS n FROM silver_incidents
  UNION ALL
  SELECT 'IncidentReports' AS TableName, 'AircraftDamageLevel' AS ColumnName, 'max_length' AS RuleName, count(*) FILTER (WHERE length(AircraftDamageLevel) > 50) AS n FROM silver_incidents
  UNION ALL
  SELECT 'IncidentReports' AS TableName, 'WeatherCondition' AS ColumnName, 'max_length' AS RuleName, count(*) FILTER (WHERE length(WeatherCondition) > 50) AS n FROM silver_incidents
  UNION ALL
  SELECT 'IncidentReports' AS TableName, 'Narrative' AS ColumnName, 'max_length' AS RuleName, count(*) FILTER (WHERE length(Narrative) > 2000) AS n FROM silver_incidents
  UNION ALL
  SELECT 'IncidentReports' AS TableName, 'ReportedBy' AS ColumnName, 'max_length' AS RuleName, count(*) FILTER (WHERE length(ReportedBy) > 50) AS n FROM silver_incidents
  UNION ALL
  SELECT 'IncidentReports' AS TableName, 'InvestigationStatus' AS ColumnName, 'max_length' AS RuleName, count(*) FILTER (WHERE length(InvestigationStatus) > 50) AS n FROM silver_incidents
  UNION ALL
  SELECT 'DimDate' AS TableName, 'DateKey' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE DateKey IS NULL) AS n FROM dim_date
  UNION ALL
  SELECT 'DimDate' AS TableName, 'Date' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE Date IS NULL) AS n FROM dim_date
  UNION ALL
  SELECT 'DimDate' AS TableName, 'Year' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE Year IS NULL) AS n FROM dim_date
  UNION ALL
  SELECT 'DimDate' AS TableName, 'Quarter' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE Quarter IS NULL) AS n FROM dim_date
  UNION ALL
  SELECT 'DimDate' AS TableName, 'Month' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE Month IS NULL) AS n FROM dim_date
  UNION ALL
  SELECT 'DimDate' AS TableName, 'MonthName' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE MonthName IS NULL) AS n FROM dim_date
  UNION ALL
  SELECT 'DimDate' AS TableName, 'Day' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE Day IS NULL) AS n FROM dim_date
  UNION ALL
  SELECT 'DimDate' AS TableName, 'WeekdayNum' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE WeekdayNum IS NULL) AS n FROM dim_date
  UNION ALL
  SELECT 'DimDate' AS TableName, 'WeekdayName' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE WeekdayName IS NULL) AS n FROM dim_date
  UNION ALL
  SELECT 'DimAirport' AS TableName, 'AirportKey' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE AirportKey IS NULL) AS n FROM dim_airport
  UNION ALL
  SELECT 'DimAirport' AS TableName, 'AirportCode' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE AirportCode IS NULL) AS n FROM dim_airport
  UNION ALL
  SELECT 'DimAirport' AS TableName, 'AirportName' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE AirportName IS NULL) AS n FROM dim_airport
  UNION ALL
  SELECT 'DimOperator' AS TableName, 'OperatorKey' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE OperatorKey IS NULL) AS n FROM dim_operator
  UNION ALL
  SELECT 'DimOperator' AS TableName, 'OperatorCode' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE OperatorCode IS NULL) AS n FROM dim_operator
  UNION ALL
  SELECT 'DimOperator' AS TableName, 'OperatorName' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE OperatorName IS NULL) AS n FROM dim_operator
  UNION ALL
  SELECT 'DimAircraft' AS TableName, 'AircraftKey' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE AircraftKey IS NULL) AS n FROM dim_aircraft
  UNION ALL
  SELECT 'DimAircraft' AS TableName, 'AircraftRegistration' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE AircraftRegistration IS NULL) AS n FROM dim_aircraft
  UNION ALL
  SELECT 'DimEventType' AS TableName, 'EventTypeKey' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE EventTypeKey IS NULL) AS n FROM dim_event_type
  UNION ALL
  SELECT 'DimEventType' AS TableName, 'EventType' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE EventType IS NULL) AS n FROM dim_event_type
  UNION ALL
  SELECT 'DimSeverity' AS TableName, 'SeverityKey' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE SeverityKey IS NULL) AS n FROM dim_severity
  UNION ALL
  SELECT 'DimSeverity' AS TableName, 'SeverityLevel' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE SeverityLevel IS NULL) AS n FROM dim_severity
  UNION ALL
  SELECT 'DimPhaseOfFlight' AS TableName, 'PhaseOfFlightKey' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE PhaseOfFlightKey IS NULL) AS n FROM dim_phase_of_flight
  UNION ALL
  SELECT 'DimPhaseOfFlight' AS TableName, 'PhaseOfFlight' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE PhaseOfFlight IS NULL) AS n FROM dim_phase_of_flight
  UNION ALL
  SELECT 'DimAircraftDamageLevel' AS TableName, 'AircraftDamageLevelKey' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE AircraftDamageLevelKey IS NULL) AS n FROM dim_damage_level
  UNION ALL
  SELECT 'DimAircraftDamageLevel' AS TableName, 'AircraftDamageLevel' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE AircraftDamageLevel IS NULL) AS n FROM dim_damage_level
  UNION ALL
  SELECT 'DimWeatherCondition' AS TableName, 'WeatherConditionKey' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE WeatherConditionKey IS NULL) AS n FROM dim_weather
  UNION ALL
  SELECT 'DimWeatherCondition' AS TableName, 'WeatherCondition' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE WeatherCondition IS NULL) AS n FROM dim_weather
  UNION ALL
  SELECT 'DimReportedBy' AS TableName, 'ReportedByKey' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE ReportedByKey IS NULL) AS n FROM dim_reported_by
  UNION ALL
  SELECT 'DimReportedBy' AS TableName, 'ReportedBy' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE ReportedBy IS NULL) AS n FROM dim_reported_by
  UNION ALL
  SELECT 'DimInvestigationStatus' AS TableName, 'InvestigationStatusKey' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE InvestigationStatusKey IS NULL) AS n FROM dim_investigation_status
  UNION ALL
  SELECT 'DimInvestigationStatus' AS TableName, 'InvestigationStatus' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE InvestigationStatus IS NULL) AS n FROM dim_investigation_status
  UNION ALL
  SELECT 'DimAirport' AS TableName, 'AirportName' AS ColumnName, 'max_length' AS RuleName, count(*) FILTER (WHERE length(AirportName) > 200) AS n FROM dim_airport
  UNION ALL
  SELECT 'DimOperator' AS TableName, 'OperatorName' AS ColumnName, 'max_length' AS RuleName, count(*) FILTER (WHERE length(OperatorName) > 200) AS n FROM dim_operator
  UNION ALL
  SELECT 'FactIncidents' AS TableName, 'IncidentId' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE IncidentId IS NULL) AS n FROM fact_incidents
  UNION ALL
  SELECT 'FactIncidents' AS TableName, 'DateKey' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE DateKey IS NULL) AS n FROM fact_incidents
  UNION ALL
  SELECT 'FactIncidents' AS TableName, 'AirportKey' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE AirportKey IS NULL) AS n FROM fact_incidents
  UNION ALL
  SELECT 'FactIncidents' AS TableName, 'OperatorKey' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE OperatorKey IS NULL) AS n FROM fact_incidents
  UNION ALL
  SELECT 'FactIncidents' AS TableName, 'AircraftKey' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE AircraftKey IS NULL) AS n FROM fact_incidents
  UNION ALL
  SELECT 'FactIncidents' AS TableName, 'EventTypeKey' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE EventTypeKey IS NULL) AS n FROM fact_incidents
  UNION ALL
  SELECT 'FactIncidents' AS TableName, 'SeverityKey' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE SeverityKey IS NULL) AS n FROM fact_incidents
  UNION ALL
  SELECT 'FactIncidents' AS TableName, 'PhaseOfFlightKey' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE PhaseOfFlightKey IS NULL) AS n FROM fact_incidents
  UNION ALL
  SELECT 'FactIncidents' AS TableName, 'AircraftDamageLevelKey' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE AircraftDamageLevelKey IS NULL) AS n FROM fact_incidents
  UNION ALL
  SELECT 'FactIncidents' AS TableName, 'WeatherConditionKey' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE WeatherConditionKey IS NULL) AS n FROM fact_incidents
  UNION ALL
  SELECT 'FactIncidents' AS TableName, 'ReportedByKey' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE ReportedByKey IS NULL) AS n FROM fact_incidents
  UNION ALL
  SELECT 'FactIncidents' AS TableName, 'InvestigationStatusKey' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE InvestigationStatusKey IS NULL) AS n FROM fact_incidents
  UNION ALL
  SELECT 'run_log' AS TableName, 'RunId' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE RunId IS NULL) AS n FROM run_log
  UNION ALL
  SELECT 'run_log' AS TableName, 'PipelineName' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE PipelineName IS NULL) AS n FROM run_log
  UNION ALL
  SELECT 'run_log' AS TableName, 'RunStatus' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE RunStatus IS NULL) AS n FROM run_log
  UNION ALL
  SELECT 'run_log' AS TableName, 'StartTime' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE StartTime IS NULL) AS n FROM run_log
  UNION ALL
  SELECT 'run_log' AS TableName, 'CreatedAt' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE CreatedAt IS NULL) AS n FROM run_log
  UNION ALL
  SELECT 'run_log' AS TableName, 'RunStatus' AS ColumnName, 'allowed_values' AS RuleName, count(*) FILTER (WHERE RunStatus IS NOT NULL AND RunStatus NOT IN ('Running', 'Succeeded', 'Failed')) AS n FROM run_log
  UNION ALL
  SELECT 'step_log' AS TableName, 'StepLogId' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE StepLogId IS NULL) AS n FROM step_log
  UNION ALL
  SELECT 'step_log' AS TableName, 'RunId' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE RunId IS NULL) AS n FROM step_log
  UNION ALL
  SELECT 'step_log' AS TableName, 'StepName' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE StepName IS NULL) AS n FROM step_log
  UNION ALL
  SELECT 'step_log' AS TableName, 'ProcedureName' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE ProcedureName IS NULL) AS n FROM step_log
  UNION ALL
  SELECT 'step_log' AS TableName, 'StepStatus' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE StepStatus IS NULL) AS n FROM step_log
  UNION ALL
  SELECT 'step_log' AS TableName, 'StartTime' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE StartTime IS NULL) AS n FROM step_log
  UNION ALL
  SELECT 'step_log' AS TableName, 'CreatedAt' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE CreatedAt IS NULL) AS n FROM step_log
  UNION ALL
  SELECT 'step_log' AS TableName, 'StepStatus' AS ColumnName, 'allowed_values' AS RuleName, count(*) FILTER (WHERE StepStatus IS NOT NULL AND StepStatus NOT IN ('Running', 'Succeeded', 'Failed')) AS n FROM step_log
  UNION ALL
  SELECT 'step_table_count_log' AS TableName, 'CountLogId' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE CountLogId IS NULL) AS n FROM step_table_count_log
  UNION ALL
  SELECT 'step_table_count_log' AS TableName, 'StepLogId' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE StepLogId IS NULL) AS n FROM step_table_count_log
  UNION ALL
  SELECT 'step_table_count_log' AS TableName, 'TableName' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE TableName IS NULL) AS n FROM step_table_count_log
  UNION ALL
  SELECT 'step_table_count_log' AS TableName, 'RowCountValue' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE RowCountValue IS NULL) AS n FROM step_table_count_log
  UNION ALL
  SELECT 'step_table_count_log' AS TableName, 'LoggedAt' AS ColumnName, 'not_null' AS RuleName, count(*) FILTER (WHERE LoggedAt IS NULL) AS n FROM step_table_count_log
)
SELECT TableName, ColumnName, RuleName, CAST(n AS BIGINT) AS IssueCount FROM counts WHERE n > 0
