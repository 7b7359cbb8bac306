-- The members whom each two classes share.
WITH audience AS (
    SELECT DISTINCT id_clase, id_usuario
    FROM clases kind
    JOIN horarios slot ON slot.id_clase = kind.id
    JOIN reserva_clases booking ON booking.id_horario = slot.id
    WHERE id_usuario IN (SELECT id FROM usuarios)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY id_clase) AS members FROM audience)
SELECT a.id_clase AS id_clase_a, b.id_clase AS id_clase_b, count(*) AS comunes,
       count(*) / (a.members + b.members - count(*)) AS jaccard
FROM sized a JOIN sized b USING (id_usuario)
WHERE a.id_clase < b.id_clase
GROUP BY a.id_clase, b.id_clase, a.members, b.members
