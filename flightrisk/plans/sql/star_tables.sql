-- Star schema restated in DuckDB SQL over the silver CTEs.
dim_date AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS DateKey, d AS Date,
         CAST(year(d) AS INTEGER) AS Year, CAST(quarter(d) AS INTEGER) AS Quarter,
         CAST(month(d) AS INTEGER) AS Month, strftime(d, '%B') AS MonthName,
         CAST(day(d) AS INTEGER) AS Day, CAST(dayofweek(d) + 1 AS INTEGER) AS WeekdayNum,
         strftime(d, '%A') AS WeekdayName
  FROM (SELECT DISTINCT EventDate AS d FROM silver_incidents
        WHERE EventDate IS NOT NULL AND EventDate <> DATE '1900-01-01')
  UNION ALL
  SELECT -1, DATE '1900-01-01', 1900, 1, 1, 'Unknown', 1, 1, 'Unknown'
),
dim_airport AS (
  SELECT CAST(row_number() OVER (ORDER BY AirportCode) AS INTEGER) AS AirportKey, AirportCode,
         IataCode, AirportName, City, StateProvince, Country, Region,
         CAST(Latitude AS DECIMAL(12,8)) AS Latitude, CAST(Longitude AS DECIMAL(12,8)) AS Longitude,
         ElevationFt, AirportType, IsActive
  FROM silver_airport WHERE upper(rtrim(AirportCode, ' ')) <> 'UNKNOWN'
  UNION ALL
  SELECT -1, 'UNKNOWN', NULL, 'Unknown Airport', NULL, NULL, NULL, NULL, NULL, NULL, NULL, 'Unknown', NULL
),
dim_operator AS (
  SELECT CAST(row_number() OVER (ORDER BY OperatorCode) AS INTEGER) AS OperatorKey, OperatorCode,
         OperatorName, OperatorType, Country, FoundedYear, FleetSize, Alliance, IsActive
  FROM silver_operator WHERE upper(rtrim(OperatorCode, ' ')) <> 'UNKNOWN'
  UNION ALL
  SELECT -1, 'UNKNOWN', 'Unknown Operator', 'Unknown', NULL, NULL, NULL, NULL, NULL
),
dim_aircraft AS (
  SELECT CAST(row_number() OVER (ORDER BY AircraftRegistration) AS INTEGER) AS AircraftKey,
         AircraftRegistration, AircraftTypeCode, Manufacturer, Model, ManufactureYear, OperatorCode,
         EngineType, EngineCount, MaxSeatingCapacity, AircraftCategory, IsActive
  FROM silver_aircraft WHERE upper(rtrim(AircraftRegistration, ' ')) <> 'UNKNOWN'
  UNION ALL
  SELECT -1, 'UNKNOWN', NULL, 'Unknown', 'Unknown', NULL, NULL, NULL, NULL, NULL, 'Unknown', NULL
),
dim_event_type AS (
  SELECT CAST(dense_rank() OVER (ORDER BY EventType) AS INTEGER) AS EventTypeKey, EventType
  FROM (SELECT DISTINCT EventType FROM silver_incidents
        WHERE EventType IS NOT NULL AND upper(rtrim(EventType, ' ')) <> 'UNKNOWN')
  UNION ALL SELECT -1, 'Unknown'
),
dim_severity AS (
  SELECT CAST(dense_rank() OVER (ORDER BY SeverityLevel) AS INTEGER) AS SeverityKey, SeverityLevel
  FROM (SELECT DISTINCT SeverityLevel FROM silver_incidents
        WHERE SeverityLevel IS NOT NULL AND upper(rtrim(SeverityLevel, ' ')) <> 'UNKNOWN')
  UNION ALL SELECT -1, 'Unknown'
),
dim_phase_of_flight AS (
  SELECT CAST(dense_rank() OVER (ORDER BY PhaseOfFlight) AS INTEGER) AS PhaseOfFlightKey, PhaseOfFlight
  FROM (SELECT DISTINCT PhaseOfFlight FROM silver_incidents
        WHERE PhaseOfFlight IS NOT NULL AND upper(rtrim(PhaseOfFlight, ' ')) <> 'UNKNOWN')
  UNION ALL SELECT -1, 'Unknown'
),
dim_damage_level AS (
  SELECT CAST(dense_rank() OVER (ORDER BY AircraftDamageLevel) AS INTEGER) AS AircraftDamageLevelKey,
         AircraftDamageLevel
  FROM (SELECT DISTINCT AircraftDamageLevel FROM silver_incidents
        WHERE AircraftDamageLevel IS NOT NULL AND upper(rtrim(AircraftDamageLevel, ' ')) <> 'UNKNOWN')
  UNION ALL SELECT -1, 'Unknown'
),
dim_weather AS (
  SELECT CAST(dense_rank() OVER (ORDER BY WeatherCondition) AS INTEGER) AS WeatherConditionKey,
         WeatherCondition
  FROM (SELECT DISTINCT WeatherCondition FROM silver_incidents
        WHERE WeatherCondition IS NOT NULL AND upper(rtrim(WeatherCondition, ' ')) <> 'UNKNOWN')
  UNION ALL SELECT -1, 'Unknown'
),
dim_reported_by AS (
  SELECT CAST(dense_rank() OVER (ORDER BY ReportedBy) AS INTEGER) AS ReportedByKey, ReportedBy
  FROM (SELECT DISTINCT ReportedBy FROM silver_incidents
        WHERE ReportedBy IS NOT NULL AND upper(rtrim(ReportedBy, ' ')) <> 'UNKNOWN')
  UNION ALL SELECT -1, 'Unknown'
),
dim_investigation_status AS (
  SELECT CAST(dense_rank() OVER (ORDER BY InvestigationStatus) AS INTEGER) AS InvestigationStatusKey,
         InvestigationStatus
  FROM (SELECT DISTINCT InvestigationStatus FROM silver_incidents
        WHERE InvestigationStatus IS NOT NULL AND upper(rtrim(InvestigationStatus, ' ')) <> 'UNKNOWN')
  UNION ALL SELECT -1, 'Unknown'
),
fact_incidents AS (
  SELECT i.IncidentId, i.ReportNumber,
         coalesce(dd.DateKey, -1) AS DateKey, coalesce(ap.AirportKey, -1) AS AirportKey,
         coalesce(op.OperatorKey, -1) AS OperatorKey, coalesce(ac.AircraftKey, -1) AS AircraftKey,
         coalesce(et.EventTypeKey, -1) AS EventTypeKey, coalesce(sv.SeverityKey, -1) AS SeverityKey,
         coalesce(ph.PhaseOfFlightKey, -1) AS PhaseOfFlightKey,
         i.InjuriesCount, i.FatalitiesCount, i.FlightNumber,
         coalesce(dm.AircraftDamageLevelKey, -1) AS AircraftDamageLevelKey,
         coalesce(wx.WeatherConditionKey, -1) AS WeatherConditionKey,
         coalesce(rb.ReportedByKey, -1) AS ReportedByKey,
         coalesce(st.InvestigationStatusKey, -1) AS InvestigationStatusKey,
         i.Narrative
  FROM silver_incidents i
  LEFT JOIN dim_date dd ON dd.Date = i.EventDate AND dd.DateKey <> -1
  LEFT JOIN dim_airport ap ON ap.AirportCode = i.AirportCode AND ap.AirportKey <> -1
  LEFT JOIN dim_operator op ON op.OperatorCode = i.OperatorCode AND op.OperatorKey <> -1
  LEFT JOIN dim_aircraft ac ON ac.AircraftRegistration = i.AircraftRegistration AND ac.AircraftKey <> -1
  LEFT JOIN dim_event_type et ON et.EventType = i.EventType AND et.EventTypeKey <> -1
  LEFT JOIN dim_severity sv ON sv.SeverityLevel = i.SeverityLevel AND sv.SeverityKey <> -1
  LEFT JOIN dim_phase_of_flight ph ON ph.PhaseOfFlight = i.PhaseOfFlight AND ph.PhaseOfFlightKey <> -1
  LEFT JOIN dim_damage_level dm ON dm.AircraftDamageLevel = i.AircraftDamageLevel AND dm.AircraftDamageLevelKey <> -1
  LEFT JOIN dim_weather wx ON wx.WeatherCondition = i.WeatherCondition AND wx.WeatherConditionKey <> -1
  LEFT JOIN dim_reported_by rb ON rb.ReportedBy = i.ReportedBy AND rb.ReportedByKey <> -1
  LEFT JOIN dim_investigation_status st ON st.InvestigationStatus = i.InvestigationStatus AND st.InvestigationStatusKey <> -1
),
fact_dated AS (
  SELECT f.*, d.Year AS IncidentYear, s.SeverityLevel AS SeverityLabel
  FROM fact_incidents f
  LEFT JOIN dim_date d ON d.DateKey = f.DateKey
  LEFT JOIN dim_severity s ON s.SeverityKey = f.SeverityKey
),
risk_rows AS (
  SELECT *,
         coalesce(InjuriesCount, 0) AS inj0, coalesce(FatalitiesCount, 0) AS fat0,
         CASE WHEN coalesce(InjuriesCount, 0) > 0 THEN 1 ELSE 0 END AS inj_flag,
         CASE WHEN coalesce(FatalitiesCount, 0) > 0 THEN 1 ELSE 0 END AS fat_flag,
         CASE WHEN coalesce(InjuriesCount, 0) > 0 OR coalesce(FatalitiesCount, 0) > 0 THEN 1 ELSE 0 END AS cas_flag,
         upper(rtrim(SeverityLabel, ' ')) AS sev
  FROM fact_dated
)
