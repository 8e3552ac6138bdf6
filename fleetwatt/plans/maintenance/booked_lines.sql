-- Every cost line with its owner, and the sign that a return gives it.
SELECT * EXCLUDE (line), line.*, strftime(line.actualdate, '%Y%m%d')::INT AS date_key,
    if(line.usetype = 'DEVOLVER', -1, 1) AS sign
FROM (SELECT wonum, parent, woclass, worktype, assetnum, unnest(cost_lines) AS line FROM work_orders)
WHERE line IS NOT NULL
