SELECT 'table' AS source, * REPLACE (meter_id::VARCHAR AS meter_id) FROM energy_readings
UNION ALL BY NAME
SELECT 'file' AS source, * EXCLUDE (co2_as_double) REPLACE (co2_as_double AS co2_g_per_kwh)
FROM energy_records
