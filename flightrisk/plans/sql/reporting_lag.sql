-- uses: silver_tables
lagged AS (
  SELECT year(CAST(try_strptime(ymd, '%Y-%m-%d') AS DATE)) AS y,
         datediff('day', CAST(try_strptime(ymd, '%Y-%m-%d') AS DATE),
                  CAST(coalesce(try_strptime(created_at, '%m/%d/%Y %H:%M'),
                                try_strptime(created_at, '%Y-%m-%d %H:%M:%S')) AS DATE)) AS lag
  FROM inc_parts
)
SELECT CAST(y AS INTEGER) AS IncidentYear, CAST(count(*) AS BIGINT) AS Reports,
       CAST(avg(lag) AS DOUBLE) AS AvgLagDays, CAST(max(lag) AS INTEGER) AS MaxLagDays,
       CAST(count(*) FILTER (WHERE lag > 30) AS BIGINT) AS LateReports,
       CAST(CAST((20000 * count(*) FILTER (WHERE lag > 30) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) AS LateShare
FROM lagged WHERE y IS NOT NULL AND lag IS NOT NULL GROUP BY 1
