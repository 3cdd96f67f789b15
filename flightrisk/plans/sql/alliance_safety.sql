-- uses: silver_tables star_tables
base AS (SELECT r.*, o.Alliance FROM risk_rows r LEFT JOIN dim_operator o ON o.OperatorKey = r.OperatorKey)
SELECT IncidentYear, Alliance, CAST(count(DISTINCT OperatorKey) AS BIGINT) AS Operators,
       CAST(count(*) AS BIGINT) AS IncidentCount, CAST(sum(fat_flag) AS BIGINT) AS FatalIncidentCount,
       CAST(sum(inj0 + fat0) AS BIGINT) AS TotalCasualties,
       CAST(CAST((20000 * sum(fat_flag) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) AS FatalIncidentRate
FROM base GROUP BY 1, 2
