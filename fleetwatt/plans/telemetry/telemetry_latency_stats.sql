-- uses: typed_frames
SELECT tipo_trama AS frame_type, day, count(*) AS frames, count(*) FILTER (delay BETWEEN -5 AND 5) AS on_time,
    on_time / frames AS on_time_share, min(delay) AS min_delay, max(delay) AS max_delay
FROM typed_frames
GROUP BY tipo_trama, day
