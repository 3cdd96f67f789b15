-- uses: silver_tables star_tables
fleet AS (SELECT OperatorCode, count(*) AS a FROM dim_aircraft WHERE AircraftKey <> -1 GROUP BY 1),
inc AS (SELECT OperatorKey, count(*) AS i FROM fact_incidents GROUP BY 1)
SELECT o.OperatorKey, o.OperatorCode, o.FleetSize, CAST(coalesce(f.a, 0) AS BIGINT) AS AircraftInMaster,
       CAST(coalesce(i.i, 0) AS BIGINT) AS IncidentCount,
       CASE WHEN coalesce(f.a, 0) > 0 THEN CAST(CAST((20000 * coalesce(i.i, 0) + f.a) // (2 * f.a) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(18,4)) END AS IncidentsPerAircraft
FROM dim_operator o LEFT JOIN fleet f ON f.OperatorCode = o.OperatorCode
LEFT JOIN inc i ON i.OperatorKey = o.OperatorKey
WHERE o.OperatorKey <> -1
