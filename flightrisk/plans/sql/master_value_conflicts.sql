-- uses: silver_tables
long AS (
  SELECT 'ref_operator' AS TableName, OperatorCode AS KeyValue, c.name AS ColumnName, c.v
  FROM op_clean, LATERAL (VALUES ('OperatorName', OperatorName), ('OperatorType', OperatorType),
       ('Country', Country), ('FoundedYear', CAST(FoundedYear AS VARCHAR)),
       ('FleetSize', CAST(FleetSize AS VARCHAR)), ('Alliance', Alliance),
       ('IsActive', CAST(IsActive AS VARCHAR))) c(name, v)
  UNION ALL
  SELECT 'ref_airport', AirportCode, c.name, c.v
  FROM ap_clean, LATERAL (VALUES ('IataCode', IataCode), ('AirportName', AirportName), ('City', City),
       ('StateProvince', StateProvince), ('Country', Country), ('Region', Region),
       ('Latitude', CAST(Latitude AS VARCHAR)), ('Longitude', CAST(Longitude AS VARCHAR)),
       ('ElevationFt', CAST(ElevationFt AS VARCHAR)), ('AirportType', AirportType),
       ('IsActive', CAST(IsActive AS VARCHAR))) c(name, v)
  UNION ALL
  SELECT 'ref_aircraft', AircraftRegistration, c.name, c.v
  FROM ac_clean, LATERAL (VALUES ('AircraftTypeCode', AircraftTypeCode), ('Manufacturer', Manufacturer),
       ('Model', Model), ('ManufactureYear', CAST(ManufactureYear AS VARCHAR)),
       ('OperatorCode', OperatorCode), ('EngineType', EngineType),
       ('EngineCount', CAST(EngineCount AS VARCHAR)),
       ('MaxSeatingCapacity', CAST(MaxSeatingCapacity AS VARCHAR)),
       ('AircraftCategory', AircraftCategory), ('IsActive', CAST(IsActive AS VARCHAR))) c(name, v)
),
groups AS (
  SELECT TableName, KeyValue, ColumnName,
         count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) AS DistinctValues,
         count(*) AS Rows
  FROM long GROUP BY 1, 2, 3
)
SELECT g.TableName, g.KeyValue, g.ColumnName, CAST(g.DistinctValues AS BIGINT) AS DistinctValues,
       CAST(g.Rows AS BIGINT) AS Rows, k.v AS KeptValue
FROM groups g
LEFT JOIN (
  SELECT 'ref_operator' AS TableName, OperatorCode AS KeyValue, c.name AS ColumnName, c.v
  FROM op_clean, LATERAL (VALUES ('OperatorName', OperatorName), ('OperatorType', OperatorType),
       ('Country', Country), ('FoundedYear', CAST(FoundedYear AS VARCHAR)),
       ('FleetSize', CAST(FleetSize AS VARCHAR)), ('Alliance', Alliance),
       ('IsActive', CAST(IsActive AS VARCHAR))) c(name, v) WHERE rn = 1
  UNION ALL
  SELECT 'ref_airport', AirportCode, c.name, c.v
  FROM ap_clean, LATERAL (VALUES ('IataCode', IataCode), ('AirportName', AirportName), ('City', City),
       ('StateProvince', StateProvince), ('Country', Country), ('Region', Region),
       ('Latitude', CAST(Latitude AS VARCHAR)), ('Longitude', CAST(Longitude AS VARCHAR)),
       ('ElevationFt', CAST(ElevationFt AS VARCHAR)), ('AirportType', AirportType),
       ('IsActive', CAST(IsActive AS VARCHAR))) c(name, v) WHERE rn = 1
  UNION ALL
  SELECT 'ref_aircraft', AircraftRegistration, c.name, c.v
  FROM ac_clean, LATERAL (VALUES ('AircraftTypeCode', AircraftTypeCode), ('Manufacturer', Manufacturer),
       ('Model', Model), ('ManufactureYear', CAST(ManufactureYear AS VARCHAR)),
       ('OperatorCode', OperatorCode), ('EngineType', EngineType),
       ('EngineCount', CAST(EngineCount AS VARCHAR)),
       ('MaxSeatingCapacity', CAST(MaxSeatingCapacity AS VARCHAR)),
       ('AircraftCategory', AircraftCategory), ('IsActive', CAST(IsActive AS VARCHAR))) c(name, v) WHERE rn = 1
) k ON k.TableName = g.TableName AND k.KeyValue = g.KeyValue AND k.ColumnName = g.ColumnName
WHERE g.DistinctValues >= 2
