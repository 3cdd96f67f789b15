-- uses: silver_tables star_tables
base AS (
  SELECT r.IncidentYear, p.Region AS AirportRegion, p.Country AS AirportCountry, r.fat_flag,
         r.inj0 + r.fat0 AS cas
  FROM risk_rows r LEFT JOIN dim_airport p ON p.AirportKey = r.AirportKey
)
SELECT CASE grouping(IncidentYear, AirportRegion, AirportCountry)
         WHEN 0 THEN 'region_country_year' WHEN 1 THEN 'region_year' WHEN 3 THEN 'year' ELSE 'all' END AS Level,
       IncidentYear, AirportRegion, AirportCountry, CAST(count(*) AS BIGINT) AS IncidentCount,
       CAST(sum(fat_flag) AS BIGINT) AS FatalIncidentCount, CAST(sum(cas) AS BIGINT) AS TotalCasualties
FROM base GROUP BY ROLLUP (IncidentYear, AirportRegion, AirportCountry)
