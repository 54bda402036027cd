WITH RECURSIVE ties AS (
    SELECT entry, 'invoice' AS kind, invoice AS document FROM ${invoice_allocations}
    WHERE invoice IN (SELECT name FROM invoices WHERE docstatus = 1)
    UNION
    SELECT entry, 'order', cited_order FROM ${invoice_allocations}
    WHERE cited_order IN (SELECT name FROM sales_orders)
    UNION
    SELECT entry, 'order', sales_order FROM ${order_allocations}
),
neighbours AS (
    SELECT DISTINCT a.entry, b.entry AS neighbour FROM ties a JOIN ties b USING (kind, document)
),
reachable (entry, reached) AS (
    SELECT entry, entry FROM neighbours
    UNION
    SELECT r.entry, n.neighbour FROM reachable r JOIN neighbours n ON n.entry = r.reached
),
clusters AS (SELECT entry, min(reached) AS cluster FROM reachable GROUP BY entry),
members AS (
    SELECT 'entry' AS kind, entry AS document, cluster FROM clusters
    UNION
    SELECT kind, document, cluster FROM ties JOIN clusters USING (entry)
)
SELECT *, count(*) OVER (PARTITION BY cluster) AS n_documents FROM members
