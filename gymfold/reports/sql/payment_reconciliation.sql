-- Members whose payments differ from the price of their plans.
WITH payments AS (SELECT DISTINCT * FROM pagos),
accounts AS (
    SELECT id,
           (SELECT coalesce(sum(precio), 0)::DECIMAL(20, 2)
            FROM usuarios_membresias JOIN membresias plan ON plan.id = id_membresia
            WHERE id_usuario = member.id) AS facturado,
           (SELECT coalesce(sum(monto), 0)::DECIMAL(20, 2)
            FROM payments WHERE id_usuario = member.id) AS pagado
    FROM usuarios member
)
SELECT *, (facturado - pagado)::DECIMAL(20, 2) AS saldo FROM accounts WHERE facturado <> pagado
