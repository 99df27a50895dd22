-- uses: analytical_base
SELECT *, mean_utilization AS u, if(total_volume > 0, total_volume, greatest(1, total_kwh / 9)) AS v
FROM analytical_base WHERE mean_utilization IS NOT NULL
