WITH spend AS (
    SELECT department_name, count(*) AS invoice_count, sum(amount_gross) AS total_spend,
           count(*) FILTER (it_tower = 'Other/Unclassified') AS unclassified_count
    FROM ${classified_spend}
    GROUP BY ALL
), marked AS (
    SELECT department_name, count(*) AS review_count
    FROM ${master_spend_reviewed}
    WHERE final_category LIKE '% (Review Required)'
    GROUP BY ALL
), alerts AS (
    SELECT department_name, count(*) AS alert_count FROM ${contract_expiry_alerts} GROUP BY ALL
)
SELECT department_name, coalesce(COLUMNS(* EXCLUDE (department_name)), 0)
FROM (FROM spend FULL JOIN marked USING (department_name) FULL JOIN alerts USING (department_name))
