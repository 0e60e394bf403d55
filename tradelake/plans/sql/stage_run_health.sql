SELECT stage, date_trunc('month', make_timestamp(epoch_us(started_at)))::DATE AS run_month,
       count(*) AS attempt_count,
       count(*) FILTER (outcome = 'failed') AS failed_count,
       count(*) FILTER (ended_at IS NULL) AS unreported_count,
       count(*) FILTER (try_number > 1) AS retry_count,
       count(*) FILTER (regexp_full_match(month_arg, ' *\d{4}(0[1-9]|1[0-2])(\.0+)? *') IS NOT TRUE) AS bad_month_count,
       avg(epoch_us(ended_at) - epoch_us(started_at)) FILTER (outcome = 'success') / 1e6 AS mean_seconds,
       max(epoch_us(ended_at) - epoch_us(started_at)) FILTER (outcome = 'success') / 1e6 AS longest_seconds
FROM (SELECT DISTINCT * FROM stage_runs)
GROUP BY ALL
