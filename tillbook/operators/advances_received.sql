-- The line that each received advance would have in each branch's ledger, for any date.
SELECT
    b.name AS branch, entry, entry_date, sales_order,
    CASE
        WHEN customer IN ('HUNGER STATION', 'KETA', 'JAHEZ', 'TO YOU') THEN 'Online Sales'
        WHEN customer = 'Walk-in Customer' THEN 'Counter Sales'
        ELSE 'Home Sales'
    END || ' - Sales Advance - ' || coalesce(mode, 'None') AS label,
    amount
FROM ${order_allocations} a
JOIN branches b ON b.warehouse = a.set_warehouse
WHERE payment_type = 'Receive'
QUALIFY row_number() OVER (PARTITION BY b.name, entry ORDER BY sales_order DESC, amount DESC) = 1
