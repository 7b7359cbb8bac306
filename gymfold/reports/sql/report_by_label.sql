-- The customers who are due to renew on the closing day.
WITH latest AS (
    SELECT id_usuario AS id, fecha_fin AS expiry,
           (SELECT nombre FROM membresias WHERE membresias.id = id_membresia) AS plan
    FROM usuarios_membresias
    QUALIFY rank() OVER (PARTITION BY id_usuario ORDER BY fecha_fin DESC) = 1
)
SELECT id, nombre, correo,
       CASE WHEN expiry IS NULL THEN 'Sin Membresia'
            WHEN expiry < DATE '2025-05-31' THEN 'Cliente Inactivo'
            WHEN expiry < DATE '2025-06-30' THEN 'Requiere Renovacion'
            ELSE 'Cliente Activo' END AS estado_cliente,
       coalesce(plan, 'Ninguna') AS tipo_membresia,
       coalesce(strftime(expiry, '%d/%m/%Y'), 'N/A') AS fecha_vencimiento
FROM usuarios LEFT JOIN latest USING (id)
WHERE estado_cliente = 'Requiere Renovacion'
