-- uses: silver_tables star_tables
agg AS (SELECT IncidentYear, EventTypeKey, {risk_block} FROM risk_rows GROUP BY IncidentYear, EventTypeKey)
SELECT a.IncidentYear, a.EventTypeKey,
       CASE WHEN upper(rtrim(d.EventType, ' ')) <> 'UNKNOWN' THEN d.EventType END AS EventType,
       a.* EXCLUDE (IncidentYear, EventTypeKey)
FROM agg a LEFT JOIN dim_event_type d ON d.EventTypeKey = a.EventTypeKey
