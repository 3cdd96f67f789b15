-- uses: silver_tables star_tables
m AS (
  SELECT d.Year * 12 + d.Month - 1 AS mi, count(*) AS n,
         sum(coalesce(InjuriesCount, 0) + coalesce(FatalitiesCount, 0)) AS c,
         count(*) FILTER (WHERE coalesce(FatalitiesCount, 0) > 0) AS f
  FROM fact_incidents x JOIN dim_date d ON d.DateKey = x.DateKey
  WHERE x.DateKey <> -1 GROUP BY 1
),
axis AS (SELECT unnest(range(min(mi), max(mi) + 1)) AS mi FROM m),
filled AS (
  SELECT a.mi, coalesce(m.n, 0) AS n, coalesce(m.c, 0) AS c, coalesce(m.f, 0) AS f
  FROM axis a LEFT JOIN m ON m.mi = a.mi
)
SELECT CAST(mi // 12 AS INTEGER) AS IncidentYear, CAST(mi % 12 + 1 AS INTEGER) AS IncidentMonth,
       CAST(n AS BIGINT) AS IncidentCount, CAST(c AS BIGINT) AS TotalCasualties,
       CAST(f AS BIGINT) AS FatalIncidentCount,
       CASE WHEN n > 0 THEN CAST(CAST((20000 * f + n) // (2 * n) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) END
         AS FatalIncidentRate,
       CAST(sum(n) OVER (ORDER BY mi ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS BIGINT)
         AS Rolling12IncidentCount
FROM filled
