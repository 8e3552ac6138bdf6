-- uses: booked_lines
SELECT wonum, assetnum, itemnum, date_key, sign < 0 AS is_return, sign * quantity AS quantity,
    sign * unitcost AS unitcost, sign * linecost AS linecost
FROM booked_lines
WHERE kind = 'MATERIAL'
