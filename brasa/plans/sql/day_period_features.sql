SELECT fire_id, hora, periodo_dia FROM featured3
