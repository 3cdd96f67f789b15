WITH as_of_t AS (SELECT max(StartTime) AS t FROM run_log),
st AS (
  SELECT RunId, count(*) AS n, arg_max(StepName, StepLogId) AS ln, arg_max(StepStatus, StepLogId) AS ls
  FROM step_log GROUP BY 1
),
open_runs AS (
  SELECT r.RunId, r.StartTime, datediff('millisecond', r.StartTime, a.t) AS ms
  FROM run_log r, as_of_t a WHERE r.RunStatus = 'Running'
)
SELECT o.RunId, o.StartTime,
       CAST(CAST((2 * 100 * o.ms + 3600000) // (2 * 3600000) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS HoursOpen,
       CAST(coalesce(st.n, 0) AS BIGINT) AS StepCount, st.ln AS LastStepName, st.ls AS LastStepStatus
FROM open_runs o LEFT JOIN st ON st.RunId = o.RunId
WHERE o.ms >= 6 * 3600000
