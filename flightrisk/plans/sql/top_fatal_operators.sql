-- uses: silver_tables star_tables
agg AS (
  SELECT r.IncidentYear, r.OperatorKey, o.OperatorCode, count(*) AS n, sum(fat_flag) AS f
  FROM risk_rows r LEFT JOIN dim_operator o ON o.OperatorKey = r.OperatorKey
  WHERE r.IncidentYear <> 1900 AND r.OperatorKey <> -1 GROUP BY 1, 2, 3
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY IncidentYear ORDER BY f DESC, n DESC, OperatorCode ASC) AS rk
  FROM agg WHERE f > 0
)
SELECT IncidentYear, CAST(rk AS INTEGER) AS Rank, OperatorKey, OperatorCode,
       CAST(f AS BIGINT) AS FatalIncidentCount, CAST(n AS BIGINT) AS IncidentCount,
       CAST(CAST((20000 * f + n) // (2 * n) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) AS FatalIncidentRate
FROM ranked WHERE rk <= 10
