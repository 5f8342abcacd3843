SELECT site_id, position::INTEGER AS position, machine
FROM (SELECT site_id, generate_subscripts(machine_names, 1) AS position, unnest(machine_names) AS machine
      FROM site_settings)
WHERE machine IS NOT NULL
