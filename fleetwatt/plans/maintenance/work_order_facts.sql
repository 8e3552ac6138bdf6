SELECT w.wonum, w.parent, w.woclass, strftime(w.reportdate, '%Y%m%d')::INT AS date_key,
    coalesce(p.worktype, w.worktype) AS work_type, coalesce(p.descriptionclass, w.descriptionclass) AS system_class,
    coalesce(nullif(p.lectodom, 0), w.lectodom) AS odometer, coalesce(p.fechalectodom, w.fechalectodom) AS odometer_at,
    trim(regexp_replace(w.description, '[ \t\r\n]+', ' ', 'g'), ' ') AS description
FROM work_orders w
LEFT JOIN (FROM work_orders WHERE woclass = 'ORDENTRABAJO') p ON p.wonum = if(w.woclass = 'ACTIVIDAD', w.parent, NULL)
