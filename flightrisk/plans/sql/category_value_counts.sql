-- uses: silver_tables
long AS (
  SELECT 'EventType' AS ColumnName, EventType AS Value FROM silver_incidents
  UNION ALL SELECT 'SeverityLevel', SeverityLevel FROM silver_incidents
  UNION ALL SELECT 'PhaseOfFlight', PhaseOfFlight FROM silver_incidents
  UNION ALL SELECT 'AircraftDamageLevel', AircraftDamageLevel FROM silver_incidents
  UNION ALL SELECT 'WeatherCondition', WeatherCondition FROM silver_incidents
  UNION ALL SELECT 'ReportedBy', ReportedBy FROM silver_incidents
  UNION ALL SELECT 'InvestigationStatus', InvestigationStatus FROM silver_incidents
)
SELECT ColumnName, Value, CAST(count(*) AS BIGINT) AS IncidentCount,
       (Value IS NULL OR upper(rtrim(Value, ' ')) = 'UNKNOWN') AS ResolvesToUnknown
FROM long GROUP BY 1, 2
