SELECT DISTINCT unnest([actual, predicted]) AS name FROM {{judged_calls}}
