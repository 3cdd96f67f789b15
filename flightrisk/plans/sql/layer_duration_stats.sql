SELECT StepName, strftime(StartTime, '%Y-%m') AS StartMonth, CAST(count(*) AS BIGINT) AS Steps,
       CAST(count(*) FILTER (WHERE StepStatus = 'Failed') AS BIGINT) AS FailedSteps,
       CAST(count(*) FILTER (WHERE StepStatus = 'Running') AS BIGINT) AS RunningSteps,
       CAST(avg(DurationSeconds) AS DOUBLE) AS AvgSeconds, max(DurationSeconds) AS MaxSeconds
FROM step_log GROUP BY 1, 2
