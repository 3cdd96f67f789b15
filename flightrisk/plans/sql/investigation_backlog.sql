-- uses: silver_tables
SELECT InvestigationStatus, CAST(year(EventDate) AS INTEGER) AS EventYear, CAST(count(*) AS BIGINT) AS OpenIncidents,
       min(EventDate) AS OldestEventDate,
       CAST(count(*) FILTER (WHERE coalesce(FatalitiesCount, 0) > 0) AS BIGINT) AS WithFatalities
FROM silver_incidents WHERE InvestigationStatus IS NULL OR InvestigationStatus <> 'CLOSED'
GROUP BY 1, 2
