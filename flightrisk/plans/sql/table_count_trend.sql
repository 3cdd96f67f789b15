WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY TableName ORDER BY LoggedAt DESC, CountLogId DESC) AS rn,
         count(*) OVER (PARTITION BY TableName) AS n
  FROM step_table_count_log
)
SELECT TableName, CAST(max(n) AS BIGINT) AS Snapshots,
       max(RowCountValue) FILTER (WHERE rn = 1) AS LatestCount,
       max(RowCountValue) FILTER (WHERE rn = 2) AS PreviousCount,
       max(RowCountValue) FILTER (WHERE rn = 1) - max(RowCountValue) FILTER (WHERE rn = 2) AS CountChange,
       max(LoggedAt) FILTER (WHERE rn = 1) AS LatestLoggedAt
FROM ranked GROUP BY TableName
