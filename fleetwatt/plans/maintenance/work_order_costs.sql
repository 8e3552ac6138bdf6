-- uses: booked_lines, work_order_facts
WITH lines AS (
    SELECT wonum, l.woclass, worktype, system_class, kind, linecost, l.date_key,
        CASE WHEN kind = 'SERVICE' THEN if(l.woclass = 'ORDENTRABAJO', wonum, l.parent) END AS root_order
    FROM booked_lines l JOIN work_order_facts USING (wonum)
), changes AS (
    SELECT wonum, unnest(history, recursive := true) FROM work_orders
)
SELECT *, (SELECT min(changedate)::DATE FROM changes c WHERE c.wonum = root_order AND status = 'APROB') AS approved_on
FROM lines
