SELECT fire_id, brightness, nivel_risco FROM featured3
