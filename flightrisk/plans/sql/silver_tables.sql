-- Silver tables restated in DuckDB SQL over the raw tables.
-- Helpers: t(x) = nullif(trim(x, ' '), ''); CODE = upper(t(x)).
op_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY upper(trim(operator_code, ' '))
    ORDER BY upper(rtrim(operator_code, ' ')) DESC,
             try_strptime(created_at, '%m/%d/%Y %H:%M') DESC NULLS LAST,
             operator_name ASC NULLS LAST, operator_type ASC NULLS LAST, country ASC NULLS LAST,
             founded_year ASC NULLS LAST, fleet_size ASC NULLS LAST, alliance ASC NULLS LAST,
             is_active ASC NULLS LAST, operator_code ASC NULLS LAST, created_at ASC NULLS LAST) AS rn
  FROM ref_operator WHERE nullif(trim(operator_code, ' '), '') IS NOT NULL
),
op_clean AS (
  SELECT rn, upper(nullif(trim(operator_code, ' '), '')) AS OperatorCode,
         nullif(trim(operator_name, ' '), '') AS OperatorName,
         upper(nullif(trim(operator_type, ' '), '')) AS OperatorType,
         nullif(trim(country, ' '), '') AS Country,
         CASE WHEN regexp_full_match(trim(founded_year, ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(founded_year, ' ') AS INTEGER) END AS FoundedYear,
         CASE WHEN regexp_full_match(trim(fleet_size, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN TRY_CAST(trunc(TRY_CAST(trim(fleet_size, ' ') AS DECIMAL(18,2))) AS INTEGER) END AS FleetSize,
         upper(nullif(trim(alliance, ' '), '')) AS Alliance,
         CASE WHEN upper(nullif(trim(is_active, ' '), '')) IN ('1', 'TRUE', 'Y', 'YES') THEN true
              WHEN upper(nullif(trim(is_active, ' '), '')) IN ('0', 'FALSE', 'N', 'NO') THEN false END AS IsActive
  FROM op_ranked
),
silver_operator AS (
  SELECT * EXCLUDE (rn) FROM op_clean WHERE rn = 1
),
ap_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY upper(trim(airport_code, ' '))
    ORDER BY upper(rtrim(airport_code, ' ')) DESC,
             try_strptime(created_at, '%m/%d/%Y %H:%M') DESC NULLS LAST,
             iata_code ASC NULLS LAST, airport_name ASC NULLS LAST, city ASC NULLS LAST,
             state_province ASC NULLS LAST, country ASC NULLS LAST, region ASC NULLS LAST,
             latitude ASC NULLS LAST, longitude ASC NULLS LAST, elevation_ft ASC NULLS LAST,
             airport_type ASC NULLS LAST, is_active ASC NULLS LAST,
             airport_code ASC NULLS LAST, created_at ASC NULLS LAST) AS rn
  FROM ref_airport WHERE nullif(trim(airport_code, ' '), '') IS NOT NULL
),
ap_clean AS (
  SELECT rn, upper(nullif(trim(airport_code, ' '), '')) AS AirportCode,
         upper(nullif(trim(iata_code, ' '), '')) AS IataCode,
         nullif(trim(airport_name, ' '), '') AS AirportName,
         nullif(trim(city, ' '), '') AS City,
         nullif(trim(state_province, ' '), '') AS StateProvince,
         nullif(trim(country, ' '), '') AS Country,
         CASE upper(nullif(trim(region, ' '), ''))
              WHEN 'NA' THEN 'NORTH AMERICA' WHEN 'APAC' THEN 'ASIA PACIFIC' WHEN 'EU' THEN 'EUROPE'
              WHEN 'LATAM' THEN 'LATIN AMERICA' WHEN 'MEA' THEN 'MIDDLE EAST AND AFRICA'
              ELSE upper(nullif(trim(region, ' '), '')) END AS Region,
         CASE WHEN regexp_full_match(trim(latitude, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN TRY_CAST(trim(latitude, ' ') AS DECIMAL(9,6)) END AS Latitude,
         CASE WHEN regexp_full_match(trim(longitude, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN TRY_CAST(trim(longitude, ' ') AS DECIMAL(9,6)) END AS Longitude,
         CASE WHEN regexp_full_match(trim(elevation_ft, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN TRY_CAST(trunc(TRY_CAST(trim(elevation_ft, ' ') AS DECIMAL(18,2))) AS INTEGER) END AS ElevationFt,
         upper(nullif(trim(airport_type, ' '), '')) AS AirportType,
         CASE WHEN upper(nullif(trim(is_active, ' '), '')) IN ('1', 'TRUE', 'Y', 'YES') THEN true
              WHEN upper(nullif(trim(is_active, ' '), '')) IN ('0', 'FALSE', 'N', 'NO') THEN false END AS IsActive
  FROM ap_ranked
),
silver_airport AS (
  SELECT * EXCLUDE (rn) FROM ap_clean WHERE rn = 1
),
ac_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY upper(trim(aircraft_registration, ' '))
    ORDER BY upper(rtrim(aircraft_registration, ' ')) DESC,
             try_strptime(created_at, '%m/%d/%Y %H:%M') DESC NULLS LAST,
             aircraft_type_code ASC NULLS LAST, manufacturer ASC NULLS LAST, model ASC NULLS LAST,
             manufacture_year ASC NULLS LAST, operator_code ASC NULLS LAST, engine_type ASC NULLS LAST,
             engine_count ASC NULLS LAST, max_seating_capacity ASC NULLS LAST,
             aircraft_category ASC NULLS LAST, is_active ASC NULLS LAST,
             aircraft_registration ASC NULLS LAST, created_at ASC NULLS LAST) AS rn
  FROM ref_aircraft WHERE nullif(trim(aircraft_registration, ' '), '') IS NOT NULL
),
ac_clean AS (
  SELECT rn, upper(nullif(trim(aircraft_registration, ' '), '')) AS AircraftRegistration,
         upper(nullif(trim(aircraft_type_code, ' '), '')) AS AircraftTypeCode,
         nullif(trim(manufacturer, ' '), '') AS Manufacturer,
         nullif(trim(model, ' '), '') AS Model,
         CASE WHEN regexp_full_match(trim(manufacture_year, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN TRY_CAST(trunc(TRY_CAST(trim(manufacture_year, ' ') AS DECIMAL(18,2))) AS INTEGER) END AS ManufactureYear,
         upper(nullif(trim(operator_code, ' '), '')) AS OperatorCode,
         upper(nullif(trim(engine_type, ' '), '')) AS EngineType,
         CASE WHEN regexp_full_match(trim(engine_count, ' '), '[+-]?[0-9]+')
                   AND TRY_CAST(trim(engine_count, ' ') AS INTEGER) BETWEEN 0 AND 255
              THEN TRY_CAST(trim(engine_count, ' ') AS INTEGER) END AS EngineCount,
         CASE WHEN regexp_full_match(trim(max_seating_capacity, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN TRY_CAST(trunc(TRY_CAST(trim(max_seating_capacity, ' ') AS DECIMAL(18,2))) AS INTEGER) END AS MaxSeatingCapacity,
         upper(nullif(trim(aircraft_category, ' '), '')) AS AircraftCategory,
         CASE WHEN upper(nullif(trim(is_active, ' '), '')) IN ('1', 'TRUE', 'Y', 'YES') THEN true
              WHEN upper(nullif(trim(is_active, ' '), '')) IN ('0', 'FALSE', 'N', 'NO') THEN false END AS IsActive
  FROM ac_ranked
),
silver_aircraft AS (
  SELECT * EXCLUDE (rn) FROM ac_clean WHERE rn = 1
),
inc_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY upper(trim(incident_id, ' '))
    ORDER BY upper(rtrim(incident_id, ' ')) DESC,
             coalesce(try_strptime(created_at, '%m/%d/%Y %H:%M'),
                      try_strptime(created_at, '%Y-%m-%d %H:%M:%S')) DESC NULLS LAST,
             report_number ASC NULLS LAST, event_datetime ASC NULLS LAST, airport_code ASC NULLS LAST,
             operator_code ASC NULLS LAST, aircraft_registration ASC NULLS LAST,
             aircraft_type_code ASC NULLS LAST, flight_number ASC NULLS LAST,
             phase_of_flight ASC NULLS LAST, event_type ASC NULLS LAST, severity_level ASC NULLS LAST,
             injuries_count ASC NULLS LAST, fatalities_count ASC NULLS LAST,
             aircraft_damage_level ASC NULLS LAST, weather_condition ASC NULLS LAST,
             narrative ASC NULLS LAST, reported_by ASC NULLS LAST, investigation_status ASC NULLS LAST,
             incident_id ASC NULLS LAST, created_at ASC NULLS LAST) AS rn
  FROM incident_reports WHERE nullif(trim(incident_id, ' '), '') IS NOT NULL
),
inc_dates AS (
  SELECT *, trim(event_datetime, ' ') AS edt FROM inc_ranked WHERE rn = 1
),
inc_parts AS (
  SELECT *,
    CASE
      WHEN regexp_matches(edt, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?: (?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:[.][0-9]+)?)?|T(?:[01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:[.][0-9]+)?)?$')
        THEN regexp_extract(edt, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1) || '-' ||
             regexp_extract(edt, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2) || '-' ||
             regexp_extract(edt, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3)
      WHEN regexp_matches(edt, '^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})(?: (?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?)?$')
        THEN regexp_extract(edt, '^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})', 1) || '-' ||
             regexp_extract(edt, '^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})', 2) || '-' ||
             regexp_extract(edt, '^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})', 3)
      WHEN regexp_matches(edt, '^([0-9]{4})([0-9]{2})([0-9]{2})$')
        THEN substr(edt, 1, 4) || '-' || substr(edt, 5, 2) || '-' || substr(edt, 7, 2)
      WHEN regexp_matches(edt, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: (?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?| (?:0?[1-9]|1[0-2]):[0-5][0-9](?::[0-5][0-9])? [AaPp][Mm])?$')
        THEN regexp_extract(edt, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 3) || '-' ||
             regexp_extract(edt, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 1) || '-' ||
             regexp_extract(edt, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 2)
    END AS ymd
  FROM inc_dates
),
inc_clean AS (
  SELECT upper(nullif(trim(incident_id, ' '), '')) AS IncidentId,
         nullif(trim(report_number, ' '), '') AS ReportNumber,
         CAST(try_strptime(ymd, '%Y-%m-%d') AS DATE) AS EventDate,
         upper(nullif(trim(airport_code, ' '), '')) AS AirportCode,
         upper(nullif(trim(operator_code, ' '), '')) AS OperatorCode,
         upper(nullif(trim(aircraft_registration, ' '), '')) AS AircraftRegistration,
         upper(nullif(trim(aircraft_type_code, ' '), '')) AS AircraftTypeCode,
         upper(nullif(trim(flight_number, ' '), '')) AS FlightNumber,
         upper(nullif(trim(phase_of_flight, ' '), '')) AS PhaseOfFlight,
         upper(nullif(trim(event_type, ' '), '')) AS EventType,
         upper(nullif(trim(severity_level, ' '), '')) AS SeverityLevel,
         CASE WHEN regexp_full_match(trim(injuries_count, ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(injuries_count, ' ') AS INTEGER) END AS InjuriesCount,
         CASE WHEN regexp_full_match(trim(fatalities_count, ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(fatalities_count, ' ') AS INTEGER) END AS FatalitiesCount,
         upper(nullif(trim(aircraft_damage_level, ' '), '')) AS AircraftDamageLevel,
         upper(nullif(trim(weather_condition, ' '), '')) AS WeatherCondition,
         lower(nullif(trim(narrative, ' '), '')) AS Narrative,
         upper(nullif(trim(reported_by, ' '), '')) AS ReportedBy,
         upper(nullif(trim(investigation_status, ' '), '')) AS InvestigationStatus
  FROM inc_parts
),
silver_incidents AS (
  SELECT i.IncidentId, i.ReportNumber, i.EventDate, i.AirportCode,
         coalesce(a.OperatorCode, i.OperatorCode) AS OperatorCode,
         i.AircraftRegistration,
         coalesce(a.AircraftTypeCode, i.AircraftTypeCode) AS AircraftTypeCode,
         i.FlightNumber, i.PhaseOfFlight, i.EventType, i.SeverityLevel, i.InjuriesCount,
         i.FatalitiesCount, i.AircraftDamageLevel, i.WeatherCondition, i.Narrative, i.ReportedBy,
         i.InvestigationStatus
  FROM inc_clean i LEFT JOIN silver_aircraft a ON a.AircraftRegistration = i.AircraftRegistration
)
