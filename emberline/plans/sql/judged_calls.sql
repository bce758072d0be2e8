-- The distinct calls that have both levels.
SELECT DISTINCT call_id, caller, date_trunc('month', called_at)::DATE AS month_start,
       confirmed_level AS actual, called_level AS predicted
FROM triage_calls WHERE confirmed_level IS NOT NULL AND called_level IS NOT NULL
