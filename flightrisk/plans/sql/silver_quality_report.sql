-- uses: silver_tables
keys AS (
  SELECT 'RefOperator' AS TableName, 'OperatorCode' AS ColumnName, OperatorCode AS KeyValue FROM silver_operator
  UNION ALL SELECT 'RefAirport', 'AirportCode', AirportCode FROM silver_airport
  UNION ALL SELECT 'RefAircraft', 'AircraftRegistration', AircraftRegistration FROM silver_aircraft
  UNION ALL SELECT 'IncidentReports', 'IncidentId', IncidentId FROM silver_incidents
),
dups AS (
  SELECT 'duplicate_or_null_key' AS CheckName, TableName, ColumnName, KeyValue, count(*) AS IssueCount
  FROM keys GROUP BY 2, 3, 4 HAVING count(*) > 1 OR KeyValue IS NULL
),
text_cols AS (
  SELECT 'RefOperator' AS TableName, OperatorCode AS k, c.name AS ColumnName, c.v
  FROM silver_operator, LATERAL (VALUES ('OperatorCode', OperatorCode), ('OperatorName', OperatorName),
       ('OperatorType', OperatorType), ('Country', Country), ('Alliance', Alliance)) c(name, v)
  UNION ALL
  SELECT 'RefAirport', AirportCode, c.name, c.v
  FROM silver_airport, LATERAL (VALUES ('AirportCode', AirportCode), ('IataCode', IataCode), ('City', City),
       ('StateProvince', StateProvince), ('Country', Country), ('Region', Region), ('AirportType', AirportType)) c(name, v)
  UNION ALL
  SELECT 'RefAircraft', AircraftRegistration, c.name, c.v
  FROM silver_aircraft, LATERAL (VALUES ('AircraftRegistration', AircraftRegistration),
       ('AircraftTypeCode', AircraftTypeCode), ('Manufacturer', Manufacturer), ('Model', Model),
       ('OperatorCode', OperatorCode), ('EngineType', EngineType), ('AircraftCategory', AircraftCategory)) c(name, v)
  UNION ALL
  SELECT 'IncidentReports', IncidentId, c.name, c.v
  FROM silver_incidents, LATERAL (VALUES ('IncidentId', IncidentId), ('ReportNumber', ReportNumber)) c(name, v)
),
untrimmed AS (
  SELECT 'untrimmed_text' AS CheckName, TableName, ColumnName, k AS KeyValue, 1 AS IssueCount
  FROM text_cols
  WHERE v <> trim(v, ' ') OR (TableName = 'RefAirport' AND ColumnName = 'Country' AND v IS NULL)
),
num_cols AS (
  SELECT 'IncidentReports' AS TableName, IncidentId AS k, 'FatalitiesCount' AS ColumnName, FatalitiesCount AS v FROM silver_incidents
  UNION ALL SELECT 'RefAircraft', AircraftRegistration, 'EngineCount', EngineCount FROM silver_aircraft
  UNION ALL SELECT 'RefAircraft', AircraftRegistration, 'MaxSeatingCapacity', MaxSeatingCapacity FROM silver_aircraft
  UNION ALL SELECT 'RefAirport', AirportCode, 'ElevationFt', ElevationFt FROM silver_airport
  UNION ALL SELECT 'RefOperator', OperatorCode, 'FoundedYear', FoundedYear FROM silver_operator
),
negative AS (
  SELECT 'negative_or_null' AS CheckName, TableName, ColumnName, k AS KeyValue, 1 AS IssueCount
  FROM num_cols WHERE v IS NULL OR v < 0
)
SELECT CheckName, TableName, ColumnName, KeyValue, CAST(IssueCount AS BIGINT) AS IssueCount FROM dups
UNION ALL SELECT CheckName, TableName, ColumnName, KeyValue, CAST(IssueCount AS BIGINT) FROM untrimmed
UNION ALL SELECT CheckName, TableName, ColumnName, KeyValue, CAST(IssueCount AS BIGINT) FROM negative
