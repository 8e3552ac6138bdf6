WITH lines AS (
    SELECT *, coalesce(ponum || '/' || polinenum, polineid::TEXT) AS line FROM purchase_order_lines
), movements AS (
    SELECT DISTINCT line, unnest(receipts) AS m FROM lines
), latest AS (
    SELECT DISTINCT ON (line) line, status, orderqty FROM lines ORDER BY revisionnum DESC NULLS LAST, polineid DESC
), answers AS (
    SELECT DISTINCT prnum, r.itemnum, o.line,
        if(latest.status = 'CAN', 0, coalesce(latest.orderqty, 0)) AS ordered, latest.status,
        (SELECT coalesce(sum(CASE m.issuetype
                WHEN 'RECIBO' THEN coalesce(m.quantity, 0) - coalesce(m.rejectqty, 0)
                WHEN 'DEVOLVER' THEN -abs(m.quantity) END::DECIMAL(28, 10)), 0)
            FROM movements WHERE line = o.line) AS received
    FROM purchase_request_lines r JOIN lines o USING (polineid) JOIN latest USING (line)
), bought AS (
    SELECT prnum, itemnum, sum(ordered) AS ordered, sum(received)::DOUBLE AS received
    FROM answers WHERE status IS DISTINCT FROM 'CAN' OR received > 0 GROUP BY ALL
), asked AS (
    SELECT prnum, itemnum, coalesce(sum(orderqty::DECIMAL(28, 10)), 0)::DOUBLE AS requested,
        min(issuedate)::DATE AS issued_on, first(status ORDER BY prlineid) AS status
    FROM purchase_request_lines GROUP BY ALL
)
SELECT a.prnum AS request, a.itemnum AS item, issued_on, status, requested, ordered, received,
    CASE WHEN ordered IS NULL THEN 'not ordered' WHEN received <= 0 THEN 'ordered'
        WHEN received < requested THEN 'partly received' ELSE 'received' END AS progress
FROM asked a LEFT JOIN bought b ON a.prnum IS NOT DISTINCT FROM b.prnum AND a.itemnum IS NOT DISTINCT FROM b.itemnum
