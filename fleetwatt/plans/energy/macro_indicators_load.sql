-- uses: published_rows
SELECT DISTINCT ON (serie, day) serie AS category, day, value, pulled_on AS loaded_on
FROM published_rows
WHERE serie IN ('TRM', 'UVR', 'IBR', 'IPC') AND value IS NOT NULL
ORDER BY pulled_on, value DESC
