WITH submitted AS ${submitted_invoices}
SELECT
    r.invoice, r.pos_profile, r.customer, abs(r.grand_total) AS refund, s.invoice AS sale,
    (epoch_us(r.posted_at) - epoch_us(s.posted_at)) // 1000000 AS gap_seconds
FROM submitted r
LEFT JOIN (FROM submitted WHERE NOT returned) s
    ON s.pos_profile = r.pos_profile AND s.customer = r.customer AND s.grand_total = abs(r.grand_total)
    AND s.posted_at BETWEEN r.posted_at - INTERVAL 14 DAY AND r.posted_at
WHERE r.returned
QUALIFY row_number() OVER (PARTITION BY r.invoice ORDER BY s.posted_at DESC, s.invoice DESC) = 1
