-- The share of each month's new members who book in each later month.
WITH member_months AS (
    SELECT id, date_trunc('month', fecha_registro)::DATE AS cohorte,
           unnest(generate_series(cohorte, DATE '2025-05-31', INTERVAL 1 MONTH)) AS mes
    FROM usuarios
),
activity AS (
    SELECT *, EXISTS (FROM reserva_clases WHERE id_usuario = member_months.id
                        AND date_trunc('month', fecha_reserva) = mes) AS active
    FROM member_months
)
SELECT cohorte, date_diff('month', cohorte, mes)::INT AS meses, count(*) AS usuarios,
       count(*) FILTER (active) AS activos, avg(active::INT) AS tasa
FROM activity
GROUP BY ALL
