-- uses: silver_tables
SELECT 'airport' AS ReferenceType, AirportCode AS CodeValue, CAST(count(*) AS BIGINT) AS IncidentCount
FROM silver_incidents WHERE AirportCode IS NOT NULL
  AND AirportCode NOT IN (SELECT AirportCode FROM silver_airport) GROUP BY 1, 2
UNION ALL
SELECT 'operator', OperatorCode, CAST(count(*) AS BIGINT)
FROM silver_incidents WHERE OperatorCode IS NOT NULL
  AND OperatorCode NOT IN (SELECT OperatorCode FROM silver_operator) GROUP BY 1, 2
UNION ALL
SELECT 'aircraft', AircraftRegistration, CAST(count(*) AS BIGINT)
FROM silver_incidents WHERE AircraftRegistration IS NOT NULL
  AND AircraftRegistration NOT IN (SELECT AircraftRegistration FROM silver_aircraft) GROUP BY 1, 2
