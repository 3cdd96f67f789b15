-- uses: silver_tables star_tables
agg AS (SELECT IncidentYear, AircraftKey, {risk_block} FROM risk_rows GROUP BY IncidentYear, AircraftKey)
SELECT a.IncidentYear, a.AircraftKey, c.AircraftRegistration, c.AircraftTypeCode,
       CASE WHEN upper(rtrim(c.Manufacturer, ' ')) <> 'UNKNOWN' THEN c.Manufacturer END AS AircraftManufacturer,
       CASE WHEN upper(rtrim(c.Model, ' ')) <> 'UNKNOWN' THEN c.Model END AS AircraftModel,
       c.ManufactureYear AS AircraftManufactureYear, c.EngineType AS AircraftEngineType,
       c.EngineCount AS AircraftEngineCount, c.MaxSeatingCapacity AS AircraftMaxSeatingCapacity,
       c.AircraftCategory, c.IsActive AS AircraftIsActive,
       a.* EXCLUDE (IncidentYear, AircraftKey)
FROM agg a LEFT JOIN dim_aircraft c ON c.AircraftKey = a.AircraftKey
