SELECT source, unnest(generate_series(first_day::DATE, DATE '2024-03-31', INTERVAL 1 DAY))::DATE AS day
FROM (VALUES ('zonal', '2024-03-01'), ('troncal', '2024-03-01'), ('dual', '2024-03-01'), ('bus_activity', '2024-03-01'),
    ('trip_details', '2024-02-15'), ('charger_errors', '2023-12-01')) sources (source, first_day)
EXCEPT SELECT sistema, fecha_clearing FROM fare_taps WHERE sistema IN ('zonal', 'troncal', 'dual')
EXCEPT SELECT 'bus_activity', fecha FROM bus_activity
EXCEPT SELECT 'trip_details', try_strptime(regexp_extract(fecha, '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y')::DATE FROM trip_details
EXCEPT SELECT 'charger_errors', error_timestamp::DATE FROM charger_errors
