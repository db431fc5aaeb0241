SELECT 'dataset' AS folder, 'UserHelpRequestActionDataset_01062024_000000.csv' AS snapshot_name,
    12 AS column_count, count(*) AS row_count
FROM (${action_rates})
UNION ALL SELECT 'users', 'UserData_01062024_000000.csv', 14, count(*) FROM app_users
UNION ALL SELECT 'help-requests', 'HelpRequestData_01062024_000000.csv', 7, count(*) FROM help_requests
