WITH
st AS (
  SELECT RunId, count(*) AS n,
         count(*) FILTER (WHERE StepStatus = 'Succeeded') AS ok,
         count(*) FILTER (WHERE StepStatus = 'Failed') AS bad,
         count(*) FILTER (WHERE StepStatus = 'Running') AS run,
         arg_max(StepName, StepLogId) AS last_name, sum(DurationSeconds) AS secs
  FROM step_log GROUP BY 1
),
sn AS (
  SELECT s.RunId, count(*) AS k FROM step_table_count_log c JOIN step_log s ON s.StepLogId = c.StepLogId GROUP BY 1
)
SELECT r.RunId, r.RunStatus, CAST(coalesce(st.n, 0) AS BIGINT) AS StepCount,
       CAST(coalesce(st.ok, 0) AS BIGINT) AS SucceededSteps, CAST(coalesce(st.bad, 0) AS BIGINT) AS FailedSteps,
       CAST(coalesce(st.run, 0) AS BIGINT) AS RunningSteps, st.last_name AS LastStepName,
       CAST(st.secs AS DECIMAL(18,2)) AS StepSeconds, CAST(coalesce(sn.k, 0) AS BIGINT) AS SnapshotRows
FROM run_log r LEFT JOIN st ON st.RunId = r.RunId LEFT JOIN sn ON sn.RunId = r.RunId
