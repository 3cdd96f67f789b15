-- uses: silver_tables star_tables
agg AS (SELECT IncidentYear, PhaseOfFlightKey, {risk_block} FROM risk_rows GROUP BY IncidentYear, PhaseOfFlightKey)
SELECT a.IncidentYear, a.PhaseOfFlightKey,
       CASE WHEN upper(rtrim(d.PhaseOfFlight, ' ')) <> 'UNKNOWN' THEN d.PhaseOfFlight END AS PhaseOfFlight,
       a.* EXCLUDE (IncidentYear, PhaseOfFlightKey)
FROM agg a LEFT JOIN dim_phase_of_flight d ON d.PhaseOfFlightKey = a.PhaseOfFlightKey
