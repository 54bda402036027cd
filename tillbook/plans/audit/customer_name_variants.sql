WITH used AS (
    SELECT customer, channel, count(*) AS n_invoices, sum(total)::DECIMAL(28, 2) AS grand_total, false AS is_standing
    FROM ${submitted_invoices}
    WHERE customer IS NOT NULL
    GROUP BY customer, channel
),
standing (customer, channel) AS (
    VALUES
        ('Walk-in Customer', 'Counter Sales'), ('Home Sales Customer', 'Home Sales'),
        ('HUNGER STATION', 'Online Sales'), ('KETA', 'Online Sales'),
        ('JAHEZ', 'Online Sales'), ('TO YOU', 'Online Sales')
),
spellings AS (
    SELECT
        *,
        trim(regexp_replace(
            translate(customer, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' +', ' ', 'g'
        ), ' ') AS form
    FROM (FROM used UNION ALL BY NAME SELECT *, true AS is_standing FROM standing)
),
mains AS (
    SELECT form, customer AS main_spelling, channel AS main_channel
    FROM spellings
    QUALIFY row_number() OVER (PARTITION BY form ORDER BY is_standing DESC, n_invoices DESC, customer) = 1
)
SELECT customer, main_spelling, n_invoices, grand_total, channel, main_channel
FROM spellings s JOIN mains USING (form)
WHERE NOT is_standing AND EXISTS (FROM spellings o WHERE o.form = s.form AND o.customer <> s.customer)
