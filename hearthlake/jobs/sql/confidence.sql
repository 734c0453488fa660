CASE WHEN count(*) < 5 THEN 'Low' WHEN count(*) < 20 THEN 'Medium' ELSE 'High' END AS benchmark_confidence,
count(*) >= 5 AS is_dashboard_benchmark
