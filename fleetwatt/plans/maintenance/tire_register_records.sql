-- Every record of the well-formed pages of tires.
SELECT unnest(from_json(try_cast(body AS JSON) -> 'results',
    '[{"codigo": "TEXT", "historico_vidas": "TEXT", "fecha_desecho": "DATE"}]'), recursive := true)
FROM landed_files
WHERE feed = 'tires'
