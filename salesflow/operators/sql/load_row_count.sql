-- Row count of the stored table (no load to compare with).
SELECT count(*)::BIGINT AS filas, NULL::BOOLEAN AS coincide FROM ventas_loaded
