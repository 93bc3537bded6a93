SELECT *
FROM (VALUES (1, 'En preparación'), (2, 'En tránsito'), (3, 'Entregado'), (4, 'Retrasado'), (5, 'Cancelado'))
     statuses (status_id, status_name)
