-- uses: silver_tables
all_rows AS (
  SELECT trim(event_datetime, ' ') AS edt FROM incident_reports
),
parsed AS (
  SELECT edt,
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
  FROM all_rows WHERE edt <> ''
),
unparsed AS (SELECT edt AS RawValue, CAST(count(*) AS BIGINT) AS RowCount
FROM parsed WHERE try_strptime(ymd, '%Y-%m-%d') IS NULL GROUP BY 1),
checks AS (
  SELECT 'bronze.ref_operator' AS TableName, 'ROW_COUNT' AS CheckName, count(*) AS IssueCount FROM ref_operator
  UNION ALL SELECT 'bronze.ref_operator', 'operator_code_null_or_blank',
         count(*) FILTER (WHERE nullif(trim(operator_code, ' '), '') IS NULL) FROM ref_operator
  UNION ALL SELECT 'bronze.ref_operator', 'duplicate_operator_code', count(*) FROM (
         SELECT upper(rtrim(operator_code, ' ')) FROM ref_operator
         WHERE nullif(trim(operator_code, ' '), '') IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'bronze.ref_airport', 'ROW_COUNT', count(*) FROM ref_airport
  UNION ALL SELECT 'bronze.ref_airport', 'airport_code_null_or_blank',
         count(*) FILTER (WHERE nullif(trim(airport_code, ' '), '') IS NULL) FROM ref_airport
  UNION ALL SELECT 'bronze.ref_airport', 'duplicate_airport_code', count(*) FROM (
         SELECT upper(rtrim(airport_code, ' ')) FROM ref_airport
         WHERE nullif(trim(airport_code, ' '), '') IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'bronze.ref_airport', 'invalid_lat_long_format', count(*) FILTER (WHERE
         (nullif(trim(latitude, ' '), '') IS NOT NULL AND NOT (
            regexp_full_match(trim(latitude, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
            AND TRY_CAST(trim(latitude, ' ') AS DECIMAL(18,6)) IS NOT NULL))
         OR (nullif(trim(longitude, ' '), '') IS NOT NULL AND NOT (
            regexp_full_match(trim(longitude, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
            AND TRY_CAST(trim(longitude, ' ') AS DECIMAL(18,6)) IS NOT NULL))) FROM ref_airport
  UNION ALL SELECT 'bronze.ref_aircraft', 'ROW_COUNT', count(*) FROM ref_aircraft
  UNION ALL SELECT 'bronze.ref_aircraft', 'aircraft_registration_null_or_blank',
         count(*) FILTER (WHERE nullif(trim(aircraft_registration, ' '), '') IS NULL) FROM ref_aircraft
  UNION ALL SELECT 'bronze.ref_aircraft', 'max_seating_capacity_null_or_blank',
         count(*) FILTER (WHERE nullif(trim(max_seating_capacity, ' '), '') IS NULL) FROM ref_aircraft
  UNION ALL SELECT 'bronze.ref_aircraft', 'duplicate_aircraft_registration', count(*) FROM (
         SELECT upper(rtrim(aircraft_registration, ' ')) FROM ref_aircraft
         WHERE nullif(trim(aircraft_registration, ' '), '') IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'bronze.ref_aircraft', 'invalid_max_seating_capacity_format', count(*) FILTER (WHERE
         nullif(trim(max_seating_capacity, ' '), '') IS NOT NULL AND NOT coalesce(
            regexp_full_match(trim(max_seating_capacity, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
            AND TRY_CAST(trunc(TRY_CAST(trim(max_seating_capacity, ' ') AS DECIMAL(18,2))) AS INTEGER) IS NOT NULL, false))
         FROM ref_aircraft
  UNION ALL SELECT 'bronze.ref_aircraft', 'invalid_engine_count_format', count(*) FILTER (WHERE
         nullif(trim(engine_count, ' '), '') IS NOT NULL AND NOT coalesce(
            regexp_full_match(trim(engine_count, ' '), '[+-]?[0-9]+')
            AND TRY_CAST(trim(engine_count, ' ') AS INTEGER) IS NOT NULL, false)) FROM ref_aircraft
  UNION ALL SELECT 'bronze.incident_reports', 'ROW_COUNT', count(*) FROM incident_reports
  UNION ALL SELECT 'bronze.incident_reports', 'incident_id_null_or_blank',
         count(*) FILTER (WHERE nullif(trim(incident_id, ' '), '') IS NULL) FROM incident_reports
  UNION ALL SELECT 'bronze.incident_reports', 'duplicate_incident_id', count(*) FROM (
         SELECT upper(rtrim(incident_id, ' ')) FROM incident_reports
         WHERE nullif(trim(incident_id, ' '), '') IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'bronze.incident_reports', 'invalid_injuries_count_format', count(*) FILTER (WHERE
         nullif(trim(injuries_count, ' '), '') IS NOT NULL AND NOT coalesce(
            regexp_full_match(trim(injuries_count, ' '), '[+-]?[0-9]+')
            AND TRY_CAST(trim(injuries_count, ' ') AS INTEGER) IS NOT NULL, false)) FROM incident_reports
  UNION ALL SELECT 'bronze.incident_reports', 'invalid_fatalities_count_format', count(*) FILTER (WHERE
         nullif(trim(fatalities_count, ' '), '') IS NOT NULL AND NOT coalesce(
            regexp_full_match(trim(fatalities_count, ' '), '[+-]?[0-9]+')
            AND TRY_CAST(trim(fatalities_count, ' ') AS INTEGER) IS NOT NULL, false)) FROM incident_reports
  UNION ALL SELECT 'bronze.incident_reports', 'invalid_event_datetime_format',
         (SELECT CAST(coalesce(sum(RowCount), 0) AS BIGINT) FROM unparsed)
)
SELECT TableName, CheckName, CAST(IssueCount AS BIGINT) AS IssueCount FROM checks ORDER BY TableName, CheckName
