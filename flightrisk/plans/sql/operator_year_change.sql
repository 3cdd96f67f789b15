-- uses: silver_tables star_tables
agg AS (
  SELECT r.IncidentYear, r.OperatorKey, o.OperatorCode, count(*) AS n, sum(fat_flag) AS f
  FROM risk_rows r LEFT JOIN dim_operator o ON o.OperatorKey = r.OperatorKey
  WHERE r.IncidentYear <> 1900 GROUP BY 1, 2, 3
)
SELECT a.IncidentYear, a.OperatorKey, a.OperatorCode, CAST(a.n AS BIGINT) AS IncidentCount,
       CAST(coalesce(p.n, 0) AS BIGINT) AS PrevYearIncidentCount,
       CAST(a.n - coalesce(p.n, 0) AS BIGINT) AS IncidentChange,
       CAST(a.f AS BIGINT) AS FatalIncidentCount,
       CAST(coalesce(p.f, 0) AS BIGINT) AS PrevYearFatalIncidentCount
FROM agg a LEFT JOIN agg p ON p.OperatorKey = a.OperatorKey AND p.IncidentYear = a.IncidentYear - 1
