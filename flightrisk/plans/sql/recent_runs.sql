SELECT RunId, PipelineName, RunStatus, StartTime, EndTime, DurationSeconds, ErrorMessage
FROM run_log ORDER BY RunId DESC LIMIT 20
