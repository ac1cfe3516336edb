WITH quotes AS (
    SELECT upper(trim(currency, ' ')) AS code, rate_date, arg_max(rate_to_pln, rate_id) AS rate
    FROM exchange_rates
    WHERE rate_to_pln > 0 AND rate_date IS NOT NULL
    GROUP BY ALL
), rated AS (
    SELECT i.*,
           CASE WHEN i.code = 'PLN' THEN 1 ELSE booking.rate END::DECIMAL(10, 6) AS booking_rate,
           CASE WHEN i.code = 'PLN' THEN 1 ELSE payment.rate END::DECIMAL(10, 6) AS payment_rate
    FROM (SELECT *, upper(trim(currency, ' ')) AS code FROM invoices) i
    ASOF LEFT JOIN quotes booking ON booking.code = i.code AND booking.rate_date <= i.invoice_date
    ASOF LEFT JOIN quotes payment ON payment.code = i.code AND payment.rate_date <= i.paid_date
)
SELECT invoice_id, currency, amount_gross, booking_rate,
       round(amount_gross::DECIMAL(22, 2) * booking_rate, 2) AS amount_pln,
       CASE WHEN lower(status) = 'paid' AND paid_date <= DATE '2026-06-15'
            THEN round(amount_gross::DECIMAL(22, 2) * payment_rate, 2) END AS paid_pln,
       paid_pln - amount_pln AS exchange_loss
FROM rated
