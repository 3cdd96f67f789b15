WITH p AS (
  SELECT *, lag(RowCountValue) OVER (PARTITION BY TableName ORDER BY LoggedAt, CountLogId) AS prev
  FROM step_table_count_log
),
r AS (
  SELECT *, CASE WHEN prev <> 0 THEN
      sign(RowCountValue - prev) * sign(prev) *
      CAST((20000 * abs(RowCountValue - prev) + abs(prev)) // (2 * abs(prev)) AS DECIMAL(18,0)) * 0.0001 END AS ratio
  FROM p
)
SELECT r.CountLogId, r.TableName, s.RunId, r.LoggedAt, r.RowCountValue, r.prev AS PreviousRowCount,
       CAST(r.ratio AS DECIMAL(18,4)) AS ChangeRatio
FROM r LEFT JOIN step_log s ON s.StepLogId = r.StepLogId
WHERE abs(r.ratio) > 0.1 OR (r.prev = 0 AND r.RowCountValue <> 0)
