-- uses: silver_tables star_tables
agg AS (SELECT IncidentYear, OperatorKey, {risk_block} FROM risk_rows GROUP BY IncidentYear, OperatorKey)
SELECT a.IncidentYear, a.OperatorKey, o.OperatorCode,
       CASE WHEN upper(rtrim(o.OperatorName, ' ')) <> 'UNKNOWN OPERATOR' THEN o.OperatorName END AS OperatorName,
       o.OperatorType, o.Country AS OperatorCountry, o.Alliance, o.IsActive AS OperatorIsActive,
       a.* EXCLUDE (IncidentYear, OperatorKey)
FROM agg a LEFT JOIN dim_operator o ON o.OperatorKey = a.OperatorKey
