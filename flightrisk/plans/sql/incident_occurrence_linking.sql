-- uses: silver_tables
-- recursive
edges AS (
  SELECT IncidentId, 'A|' || CAST(EventDate AS VARCHAR) || '|' || AircraftRegistration AS g
  FROM silver_incidents WHERE EventDate IS NOT NULL AND AircraftRegistration IS NOT NULL
  UNION
  SELECT IncidentId, 'F|' || CAST(EventDate AS VARCHAR) || '|' || FlightNumber
  FROM silver_incidents WHERE EventDate IS NOT NULL AND FlightNumber IS NOT NULL
),
pairs AS (
  SELECT DISTINCT a.IncidentId AS x, b.IncidentId AS y FROM edges a JOIN edges b ON a.g = b.g
),
walk AS (
  SELECT x, y FROM pairs
  UNION
  SELECT w.x, p.y FROM walk w JOIN pairs p ON p.x = w.y
),
comp AS (SELECT x AS IncidentId, min(y) AS OccurrenceId FROM walk GROUP BY x),
labelled AS (
  SELECT s.IncidentId, coalesce(c.OccurrenceId, s.IncidentId) AS OccurrenceId
  FROM silver_incidents s LEFT JOIN comp c ON c.IncidentId = s.IncidentId
)
SELECT IncidentId, OccurrenceId, CAST(count(*) OVER (PARTITION BY OccurrenceId) AS BIGINT) AS OccurrenceSize
FROM labelled
