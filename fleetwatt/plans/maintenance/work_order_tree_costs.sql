-- uses: booked_lines
WITH RECURSIVE tree AS (
    SELECT wonum AS root, wonum, 0 AS depth
    FROM work_orders
    WHERE parent IS NULL OR parent NOT IN (SELECT wonum FROM work_orders)
    UNION ALL
    SELECT root, child.wonum, depth + 1 FROM tree JOIN work_orders child ON child.parent = tree.wonum
)
SELECT root, count(DISTINCT wonum) AS members, max(depth) AS depth, coalesce(sum(sign * linecost), 0) AS cost
FROM tree LEFT JOIN booked_lines USING (wonum)
GROUP BY root
