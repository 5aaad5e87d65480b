-- Each id's mean and sample deviation of filled hourly temperature.
WITH log_rows AS (@log_rows@), vib_rows AS (@vib_rows@), aligned AS (@aligned(hour)@),
     filled AS (@filled@)
SELECT equipment_id, count(*) AS hours, count(avg_temp) AS scored_hours,
       avg(avg_temp) AS mean_temp, stddev_samp(avg_temp) AS sd_temp
FROM filled GROUP BY 1
