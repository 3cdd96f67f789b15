-- uses: silver_tables
x AS (
  SELECT i.IncidentId, i.AircraftRegistration, i.OperatorCode AS ReportedOperatorCode,
         a.OperatorCode AS MasterOperatorCode, i.AircraftTypeCode AS ReportedTypeCode,
         a.AircraftTypeCode AS MasterTypeCode,
         (a.OperatorCode IS NOT NULL AND (i.OperatorCode IS NULL OR a.OperatorCode <> i.OperatorCode)) AS OperatorChanged,
         (a.AircraftTypeCode IS NOT NULL AND (i.AircraftTypeCode IS NULL OR a.AircraftTypeCode <> i.AircraftTypeCode)) AS TypeChanged
  FROM inc_clean i LEFT JOIN silver_aircraft a ON a.AircraftRegistration = i.AircraftRegistration
)
SELECT * FROM x WHERE OperatorChanged OR TypeChanged
