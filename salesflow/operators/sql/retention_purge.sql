-- The stored table after deleting sales dated before today minus 24 months.
SELECT * FROM ventas_loaded WHERE fecha >= (current_date - INTERVAL 24 MONTH)::DATE ORDER BY id
