-- Every stock movement in its item's order, with its price and the balance after it.
WITH movements AS (
    SELECT itemnum AS item, m.actualdate AS moved_at, 'purchase' AS source, polineid AS document,
        m.quantity::DECIMAL(28, 10) - coalesce(m.rejectqty, 0)::DECIMAL(28, 10) AS change, unitcost AS price
    FROM (SELECT DISTINCT polineid, itemnum, unitcost, unnest(receipts) AS m FROM purchase_order_lines)
    WHERE m.issuetype IN ('RECIBO', 'DEVOLVER')
    UNION ALL
    SELECT c.itemnum, c.actualdate, 'workshop', wonum, c.quantity::DECIMAL(28, 10) * if(c.usetype = 'DEVOLVER', 1, -1), NULL
    FROM (SELECT wonum, unnest(cost_lines) AS c FROM work_orders) WHERE c.kind = 'MATERIAL'
)
SELECT item, row_number() OVER w AS seq, moved_at, source, document, change, sum(change) OVER w AS balance, price
FROM movements WHERE item IS NOT NULL AND moved_at IS NOT NULL AND change IS NOT NULL
WINDOW w AS (PARTITION BY item ORDER BY moved_at, source, document, change ROWS UNBOUNDED PRECEDING)
