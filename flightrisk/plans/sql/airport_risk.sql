-- uses: silver_tables star_tables
agg AS (SELECT IncidentYear, AirportKey, {risk_block} FROM risk_rows GROUP BY IncidentYear, AirportKey)
SELECT a.IncidentYear, a.AirportKey, p.AirportCode, p.IataCode,
       CASE WHEN upper(rtrim(p.AirportName, ' ')) <> 'UNKNOWN AIRPORT' THEN p.AirportName END AS AirportName,
       p.City AS AirportCity, p.StateProvince AS AirportStateProvince, p.Country AS AirportCountry,
       p.Region AS AirportRegion, p.AirportType, p.IsActive AS AirportIsActive,
       a.* EXCLUDE (IncidentYear, AirportKey)
FROM agg a LEFT JOIN dim_airport p ON p.AirportKey = a.AirportKey
