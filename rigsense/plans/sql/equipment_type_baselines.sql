-- Mean and sample deviation of each filled hourly metric per equipment type.
WITH @feature_ctes@
SELECT e.equipment_type, count(DISTINCT f.equipment_id) AS machines, count(*) AS hours,
       avg(avg_temp) AS mean_temp, stddev_samp(avg_temp) AS sd_temp,
       avg(avg_psi) AS mean_psi, stddev_samp(avg_psi) AS sd_psi,
       avg(avg_rpm) AS mean_rpm, stddev_samp(avg_rpm) AS sd_rpm,
       avg(avg_vib) AS mean_vib, stddev_samp(avg_vib) AS sd_vib
FROM features f JOIN equipment e ON f.equipment_id = e.equipment_id
GROUP BY 1
