-- uses: silver_tables
SELECT EventDate, CAST(count(*) AS BIGINT) AS IncidentCount,
       CAST(count(*) FILTER (WHERE coalesce(FatalitiesCount, 0) > 0) AS BIGINT) AS FatalIncidentCount
FROM silver_incidents WHERE EventDate IS NOT NULL GROUP BY 1
