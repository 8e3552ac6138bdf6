-- uses: stock_balances
WITH laid AS (
    SELECT *, sum(abs(change)) OVER (PARTITION BY item, change > 0
        ORDER BY moved_at, source, document, change, price NULLS FIRST ROWS UNBOUNDED PRECEDING) AS high
    FROM stock_balances WHERE change <> 0
), spans AS (
    SELECT item, change > 0 AS is_lot, high - abs(change) AS low, high, moved_at, source, document, price FROM laid
    UNION ALL
    -- After the last lot and the last issue of an item comes an endless one that stands for none.
    SELECT item, is_lot, coalesce(max(high) FILTER ((change > 0) = is_lot), 0), 100000000000000000000, NULL, NULL, NULL, NULL
    FROM laid, unnest([true, false]) AS sides(is_lot) GROUP BY ALL
)
SELECT item,
    CASE WHEN i.source IS NULL THEN 'in stock' WHEN l.source IS NULL THEN 'never received'
        WHEN i.moved_at < l.moved_at THEN 'taken before its receipt' ELSE 'used' END AS state,
    l.moved_at AS received_at, l.source AS receipt_source, l.document AS receipt_document,
    i.moved_at AS issued_at, i.source AS issue_source, i.document AS issue_document,
    (least(l.high, i.high) - greatest(l.low, i.low))::DOUBLE AS quantity, quantity * l.price AS value,
    (coalesce(i.moved_at::DATE, DATE '2024-04-01') - l.moved_at::DATE)::INTEGER AS days_held
FROM spans l JOIN spans i USING (item)
WHERE l.is_lot AND NOT i.is_lot AND l.low < i.high AND i.low < l.high AND coalesce(l.source, i.source) IS NOT NULL
