SELECT CountLogId, StepLogId, TableName, RowCountValue, LoggedAt
FROM step_table_count_log ORDER BY CountLogId DESC LIMIT 50
