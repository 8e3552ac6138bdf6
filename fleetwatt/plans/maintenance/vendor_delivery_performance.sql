WITH receipts AS (
    SELECT DISTINCT polineid, ponum, vendor, orderdate, requireddate, unnest(receipts) AS r FROM purchase_order_lines
)
SELECT vendor, date_trunc('month', r.actualdate)::DATE AS month, count(*) AS receipts,
    count(DISTINCT ponum) AS purchases, coalesce(sum(r.linecost), 0) AS spend,
    median(r.actualdate::DATE - orderdate::DATE) AS median_lead_days,
    avg((r.actualdate::DATE <= requireddate::DATE)::INT) AS on_time_share,
    if(round(sum(r.quantity), 9) > 0, coalesce(sum(r.rejectqty), 0) / sum(r.quantity), NULL) AS rejected_share
FROM receipts
WHERE r.issuetype = 'RECIBO' AND r.actualdate IS NOT NULL
GROUP BY ALL
