SELECT report_id, model, model_id, version, deployed,
       if(isnan(s.accuracy), NULL, s.accuracy) AS accuracy_reported,
       if(isnan(r.accuracy), NULL, r.accuracy) AS accuracy_declared,
       if(isnan(s.latency_ms), NULL, s.latency_ms) AS latency_ms_reported,
       r.latency_ms AS latency_ms_declared,
       accuracy_reported - accuracy_declared AS accuracy_gap,
       latency_ms_reported - latency_ms_declared AS latency_gap
FROM serving_stats s JOIN model_registry r ON model = model_id
