WITH tenders AS (
    SELECT
        i.*,
        (
            SELECT coalesce(sum(amount), 0) FROM till_payments WHERE parent = invoice AND mode_of_payment = 'Card'
        ) AS card,
        invoice IN (SELECT parent FROM till_payments WHERE starts_with(mode_of_payment, 'Cash')) AS has_cash,
        if(customer IS NULL, 'nobody', channel) AS side
    FROM ${submitted_invoices} i
    WHERE posting_date BETWEEN '2026-01-01' AND '2026-06-30'
),
spread AS (
    SELECT
        posting_date, pos_profile, invoice, grand_total,
        if(side = 'Counter Sales' AND has_cash, paid - change - card, 0) AS walkin_cash,
        if(side = 'Counter Sales', card, 0) AS walkin_card,
        if(side = 'Home Sales' AND has_cash, paid - change - card, 0) AS home_cash,
        if(side = 'Home Sales', card, 0) AS home_card,
        if(customer = 'HUNGER STATION', grand_total, 0) AS hunger_station,
        if(customer = 'KETA', grand_total, 0) AS keeta,
        if(customer = 'JAHEZ', grand_total, 0) AS jahez,
        if(customer = 'TO YOU', grand_total, 0) AS to_you
    FROM tenders
)
SELECT posting_date, pos_profile, invoice, COLUMNS(* EXCLUDE (posting_date, pos_profile, invoice))::DECIMAL(28, 2)
FROM spread
