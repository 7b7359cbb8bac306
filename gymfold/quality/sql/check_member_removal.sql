-- The rows that name each member.
WITH counts AS (
    SELECT id,
           (SELECT count(*) FROM usuarios_membresias WHERE id_usuario = member.id) AS suscripciones,
           (SELECT count(*) FROM reserva_clases WHERE id_usuario = member.id) AS reservas,
           (SELECT count(DISTINCT id) FROM pagos WHERE id_usuario = member.id) AS pagos
    FROM usuarios member
)
SELECT *, suscripciones + reservas + pagos = 0 AS eliminable FROM counts
