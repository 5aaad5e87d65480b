-- Trailing 24-hour mean of filled temperature per id.
WITH @feature_ctes@
SELECT equipment_id, window_start, avg_temp,
       avg(avg_temp) OVER w AS rolling_temp, count(avg_temp) OVER w AS hours_in_window
FROM features
WINDOW w AS (PARTITION BY equipment_id ORDER BY window_start
             RANGE BETWEEN INTERVAL 23 hours PRECEDING AND CURRENT ROW)
