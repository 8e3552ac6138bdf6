-- uses: case_stage_merge
SELECT * FROM case_stage_merge JOIN quality_cases ON fila = source_row
