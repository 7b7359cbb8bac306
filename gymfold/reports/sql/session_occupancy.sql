-- Capacity, bookings and free seats of every session.
WITH occupancy AS (
    SELECT *, (SELECT count(*) FROM reserva_clases WHERE id_horario = horarios.id) AS booked
    FROM horarios
)
SELECT id, cupo_max, booked AS reservas, cupo_max - booked AS libres, booked >= cupo_max AS lleno
FROM occupancy
