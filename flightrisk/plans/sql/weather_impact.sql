-- uses: silver_tables star_tables
agg AS (SELECT IncidentYear, WeatherConditionKey, {risk_block} FROM risk_rows GROUP BY IncidentYear, WeatherConditionKey)
SELECT a.IncidentYear, a.WeatherConditionKey,
       CASE WHEN upper(rtrim(d.WeatherCondition, ' ')) <> 'UNKNOWN' THEN d.WeatherCondition END AS WeatherCondition,
       a.* EXCLUDE (IncidentYear, WeatherConditionKey)
FROM agg a LEFT JOIN dim_weather d ON d.WeatherConditionKey = a.WeatherConditionKey
