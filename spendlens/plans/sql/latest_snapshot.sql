SELECT *
FROM license_usage_log
QUALIFY 1 = rank() OVER (
    PARTITION BY license_id ORDER BY snapshot_date DESC NULLS LAST, log_id DESC
)
