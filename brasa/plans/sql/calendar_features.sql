SELECT fire_id, mes, ano, dia_semana, estacao FROM featured3
