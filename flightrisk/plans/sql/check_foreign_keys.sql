-- uses: silver_tables star_tables
child AS (
  SELECT 'FactIncidents' AS ChildTable, 'DateKey' AS ChildColumn, DateKey AS v FROM fact_incidents
  UNION ALL SELECT 'FactIncidents', 'AirportKey', AirportKey FROM fact_incidents
  UNION ALL SELECT 'FactIncidents', 'OperatorKey', OperatorKey FROM fact_incidents
  UNION ALL SELECT 'FactIncidents', 'AircraftKey', AircraftKey FROM fact_incidents
  UNION ALL SELECT 'FactIncidents', 'EventTypeKey', EventTypeKey FROM fact_incidents
  UNION ALL SELECT 'FactIncidents', 'SeverityKey', SeverityKey FROM fact_incidents
  UNION ALL SELECT 'FactIncidents', 'PhaseOfFlightKey', PhaseOfFlightKey FROM fact_incidents
  UNION ALL SELECT 'FactIncidents', 'AircraftDamageLevelKey', AircraftDamageLevelKey FROM fact_incidents
  UNION ALL SELECT 'FactIncidents', 'WeatherConditionKey', WeatherConditionKey FROM fact_incidents
  UNION ALL SELECT 'FactIncidents', 'ReportedByKey', ReportedByKey FROM fact_incidents
  UNION ALL SELECT 'FactIncidents', 'InvestigationStatusKey', InvestigationStatusKey FROM fact_incidents
  UNION ALL SELECT 'step_log', 'RunId', RunId FROM step_log
  UNION ALL SELECT 'step_table_count_log', 'StepLogId', StepLogId FROM step_table_count_log
),
parent AS (
  SELECT 'DateKey' AS c, DateKey AS v FROM dim_date
  UNION ALL SELECT 'AirportKey', AirportKey FROM dim_airport
  UNION ALL SELECT 'OperatorKey', OperatorKey FROM dim_operator
  UNION ALL SELECT 'AircraftKey', AircraftKey FROM dim_aircraft
  UNION ALL SELECT 'EventTypeKey', EventTypeKey FROM dim_event_type
  UNION ALL SELECT 'SeverityKey', SeverityKey FROM dim_severity
  UNION ALL SELECT 'PhaseOfFlightKey', PhaseOfFlightKey FROM dim_phase_of_flight
  UNION ALL SELECT 'AircraftDamageLevelKey', AircraftDamageLevelKey FROM dim_damage_level
  UNION ALL SELECT 'WeatherConditionKey', WeatherConditionKey FROM dim_weather
  UNION ALL SELECT 'ReportedByKey', ReportedByKey FROM dim_reported_by
  UNION ALL SELECT 'InvestigationStatusKey', InvestigationStatusKey FROM dim_investigation_status
  UNION ALL SELECT 'RunId', RunId FROM run_log
  UNION ALL SELECT 'StepLogId', StepLogId FROM step_log
)
SELECT ChildTable, ChildColumn, CAST(v AS VARCHAR) AS KeyValue, CAST(count(*) AS BIGINT) AS IssueCount
FROM child x
WHERE v IS NULL OR NOT EXISTS (SELECT 1 FROM parent p WHERE p.c = x.ChildColumn AND p.v = x.v)
GROUP BY 1, 2, 3
