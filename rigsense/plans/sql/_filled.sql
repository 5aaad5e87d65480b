-- Aligned rows of non-null ids with each mean carried forward.  Needs aligned.
SELECT equipment_id, window_start, window_end,
       last_value(avg_temp IGNORE NULLS) OVER w AS avg_temp,
       last_value(avg_psi IGNORE NULLS) OVER w AS avg_psi,
       last_value(avg_rpm IGNORE NULLS) OVER w AS avg_rpm,
       last_value(avg_vib IGNORE NULLS) OVER w AS avg_vib
FROM aligned
WHERE equipment_id IS NOT NULL
WINDOW w AS (PARTITION BY equipment_id ORDER BY window_start
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
