SELECT * EXCLUDE (part), part.*
FROM (SELECT wonum, parent, woclass, siteid, unnest(planned) AS part FROM work_orders WHERE status = 'EMAT')
WHERE part IS NOT NULL
