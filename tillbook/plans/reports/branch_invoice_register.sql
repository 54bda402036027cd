WITH roles (pos_profile, mode_of_payment, role) AS (
    VALUES
        ('Saihat', 'Cash-Saihat', 'cash'), ('Saihat', 'Card-SA', 'card'), ('Saihat', 'Card-FA', 'card'),
        ('Faisaliya', 'Cash-FA', 'cash'), ('Faisaliya', 'Card-FA', 'card'),
        ('Doha', 'Cash-Doha', 'cash'), ('Doha', 'Card-DO', 'card'), ('Doha', 'Card-FA', 'card')
),
selected AS (
    SELECT *, if(customer IS NULL, 'nobody', channel) AS side
    FROM ${submitted_invoices}
    WHERE posted_at BETWEEN '2026-01-01 03:00:00' AND '2026-07-01 03:00:00'
),
at_till AS (
    SELECT
        invoice,
        coalesce(sum(amount) FILTER (role = 'card'), 0) AS card,
        count(*) FILTER (role = 'cash') > 0 AS has_cash,
        count(*) FILTER (t.mode_of_payment IN (SELECT mode_of_payment FROM roles)) > 0 AS has_branch_mode
    FROM selected i
    LEFT JOIN till_payments t ON t.parent = i.invoice
    LEFT JOIN roles r ON r.pos_profile = i.pos_profile AND r.mode_of_payment = t.mode_of_payment
    GROUP BY invoice
),
by_entry AS (
    SELECT invoice, true AS has_entry, sum(allocated_amount) AS allocated, max(mode) AS entry_mode
    FROM ${invoice_allocations}
    GROUP BY invoice
),
spread AS (
    SELECT
        posting_date, pos_profile, invoice, grand_total,
        if(side = 'Counter Sales' AND has_cash, paid - change - card, 0) AS walkin_cash,
        if(side = 'Counter Sales', card, 0) AS walkin_card,
        if(
            side = 'Home Sales' AND (has_cash OR starts_with(entry_mode, 'Cash')),
            if(card > 0, paid - change - card, coalesce(allocated, grand_total)),
            0
        ) AS home_cash,
        CASE
            WHEN side <> 'Home Sales' THEN 0
            WHEN card > 0 THEN card
            WHEN regexp_matches(entry_mode, '^(Card|Mada|Visa)') THEN coalesce(allocated, grand_total)
            ELSE 0
        END AS home_card,
        if(side = 'Home Sales' AND has_entry IS NULL AND NOT has_branch_mode, grand_total, 0) AS home_credit,
        if(customer = 'HUNGER STATION', grand_total, 0) AS hunger_station,
        if(customer = 'KETA', grand_total, 0) AS keeta,
        if(customer = 'JAHEZ', grand_total, 0) AS jahez,
        if(customer = 'TO YOU', grand_total, 0) AS to_you
    FROM selected
    JOIN at_till USING (invoice)
    LEFT JOIN by_entry USING (invoice)
)
SELECT posting_date, pos_profile, invoice, COLUMNS(* EXCLUDE (posting_date, pos_profile, invoice))::DECIMAL(28, 2)
FROM spread
