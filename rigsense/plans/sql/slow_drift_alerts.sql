-- Cumulative sums of each machine's deviations, reset at 0, followed hour by hour.
WITH RECURSIVE @feature_ctes@,
     long AS (SELECT equipment_id, window_start, 'temp' AS metric, avg_temp AS x FROM features
              UNION ALL SELECT equipment_id, window_start, 'psi', avg_psi FROM features
              UNION ALL SELECT equipment_id, window_start, 'rpm', avg_rpm FROM features
              UNION ALL SELECT equipment_id, window_start, 'vib', avg_vib FROM features),
     z AS (SELECT *, (x - avg(x) OVER m) / CASE WHEN min(x) OVER m < max(x) OVER m THEN stddev_samp(x) OVER m END AS z
           FROM long WINDOW m AS (PARTITION BY equipment_id, metric)),
     listed AS (SELECT equipment_id, metric, direction, list(window_start ORDER BY window_start) AS times,
                       list(CASE direction WHEN 'up' THEN z ELSE -z END ORDER BY window_start) AS steps
                FROM z, (VALUES ('up'), ('down')) d(direction) WHERE z IS NOT NULL GROUP BY ALL),
     walk AS (SELECT equipment_id, metric, direction, times, steps, 0 AS i, 0.0::DOUBLE AS score, 0 AS stretch FROM listed
              UNION ALL
              SELECT equipment_id, metric, direction, times, steps, i + 1, greatest(0, score + steps[i + 1] - 0.5),
                     stretch + CASE WHEN score + steps[i + 1] - 0.5 <= 0 THEN 1 ELSE 0 END
              FROM walk WHERE i < len(steps))
SELECT equipment_id, metric, direction, min(times[i]) AS drift_start, min(times[i]) FILTER (WHERE score > 8) AS detected_at,
       max(times[i]) AS drift_end, count(*) AS hours, max(score) AS peak_score
FROM walk WHERE score > 0 GROUP BY equipment_id, metric, direction, stretch HAVING max(score) > 8
