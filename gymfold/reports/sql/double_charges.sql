-- Payments that repeat another one within ten minutes.
WITH payments AS (SELECT DISTINCT * FROM pagos)
SELECT id, id_usuario, monto, fecha_pago, lag(id) OVER alike AS id_anterior
FROM payments
WHERE id_usuario IS NOT NULL AND monto > 0
WINDOW alike AS (PARTITION BY id_usuario, monto, metodo_pago ORDER BY fecha_pago, id)
QUALIFY fecha_pago <= lag(fecha_pago) OVER alike + INTERVAL 600 SECOND
