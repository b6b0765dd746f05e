-- The ten rows with the smallest id.
SELECT * FROM ventas_loaded ORDER BY id LIMIT 10
