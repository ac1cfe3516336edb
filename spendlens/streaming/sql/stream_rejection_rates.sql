SELECT *,
       round(((missing_count + inactive_count) * 100000 // submission_count) * 0.001, 2)
           AS rejected_pct
FROM (
    SELECT make_timestamp(epoch_us(submitted_at))::DATE AS submitted_date,
           count(*) AS submission_count,
           count(*) FILTER (is_active IS NULL) AS missing_count,
           count(*) FILTER (is_active = 0) AS inactive_count,
           coalesce(sum(amount_gross) FILTER (coalesce(is_active, 0) = 0), 0) AS rejected_gross
    FROM (SELECT DISTINCT * FROM invoice_inbox) LEFT JOIN cost_centers USING (cost_center_id)
    GROUP BY ALL
)
