-- uses: silver_tables
r AS (
  SELECT 'ref_operator' AS TableName, count(*) AS RawRows,
         count(*) FILTER (WHERE nullif(trim(operator_code, ' '), '') IS NULL) AS BlankKeyRows,
         (SELECT count(*) FROM silver_operator) AS SilverRows FROM ref_operator
  UNION ALL
  SELECT 'ref_airport', count(*), count(*) FILTER (WHERE nullif(trim(airport_code, ' '), '') IS NULL),
         (SELECT count(*) FROM silver_airport) FROM ref_airport
  UNION ALL
  SELECT 'ref_aircraft', count(*), count(*) FILTER (WHERE nullif(trim(aircraft_registration, ' '), '') IS NULL),
         (SELECT count(*) FROM silver_aircraft) FROM ref_aircraft
  UNION ALL
  SELECT 'incident_reports', count(*), count(*) FILTER (WHERE nullif(trim(incident_id, ' '), '') IS NULL),
         (SELECT count(*) FROM silver_incidents) FROM incident_reports
)
SELECT TableName, CAST(RawRows AS BIGINT) AS RawRows, CAST(BlankKeyRows AS BIGINT) AS BlankKeyRows,
       CAST(RawRows - BlankKeyRows - SilverRows AS BIGINT) AS DuplicateRowsDropped,
       CAST(SilverRows AS BIGINT) AS SilverRows
FROM r
