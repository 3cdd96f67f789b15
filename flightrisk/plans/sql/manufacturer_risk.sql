-- uses: silver_tables star_tables
base AS (
  SELECT r.*, CASE WHEN upper(trim(c.Manufacturer, ' ')) <> 'UNKNOWN' THEN upper(trim(c.Manufacturer, ' ')) END AS Manufacturer
  FROM risk_rows r LEFT JOIN dim_aircraft c ON c.AircraftKey = r.AircraftKey
)
SELECT IncidentYear, Manufacturer, CAST(count(*) AS BIGINT) AS IncidentCount,
       CAST(count(DISTINCT CASE WHEN AircraftKey <> -1 THEN AircraftKey END) AS BIGINT) AS Airframes,
       CAST(sum(fat_flag) AS BIGINT) AS FatalIncidentCount, CAST(sum(inj0 + fat0) AS BIGINT) AS TotalCasualties,
       CAST(CAST((20000 * sum(fat_flag) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) AS FatalIncidentRate
FROM base GROUP BY 1, 2
