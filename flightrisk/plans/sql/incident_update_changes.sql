-- uses: silver_tables update_tables
pairs AS (
  SELECT o.IncidentId, c.name AS ColumnName, c.ov AS OldValue, c.nv AS NewValue
  FROM silver_incidents o JOIN silver_updates n ON n.IncidentId = o.IncidentId,
  LATERAL (VALUES
    ('ReportNumber', o.ReportNumber, n.ReportNumber),
    ('EventDate', CAST(o.EventDate AS VARCHAR), CAST(n.EventDate AS VARCHAR)),
    ('AirportCode', o.AirportCode, n.AirportCode),
    ('OperatorCode', o.OperatorCode, n.OperatorCode),
    ('AircraftRegistration', o.AircraftRegistration, n.AircraftRegistration),
    ('AircraftTypeCode', o.AircraftTypeCode, n.AircraftTypeCode),
    ('FlightNumber', o.FlightNumber, n.FlightNumber),
    ('PhaseOfFlight', o.PhaseOfFlight, n.PhaseOfFlight),
    ('EventType', o.EventType, n.EventType),
    ('SeverityLevel', o.SeverityLevel, n.SeverityLevel),
    ('InjuriesCount', CAST(o.InjuriesCount AS VARCHAR), CAST(n.InjuriesCount AS VARCHAR)),
    ('FatalitiesCount', CAST(o.FatalitiesCount AS VARCHAR), CAST(n.FatalitiesCount AS VARCHAR)),
    ('AircraftDamageLevel', o.AircraftDamageLevel, n.AircraftDamageLevel),
    ('WeatherCondition', o.WeatherCondition, n.WeatherCondition),
    ('Narrative', o.Narrative, n.Narrative),
    ('ReportedBy', o.ReportedBy, n.ReportedBy),
    ('InvestigationStatus', o.InvestigationStatus, n.InvestigationStatus)) c(name, ov, nv)
)
SELECT IncidentId, ColumnName, OldValue, NewValue FROM pairs WHERE OldValue IS DISTINCT FROM NewValue
