SELECT fire_id, latitude, longitude, brightness, frp FROM clean
ORDER BY md5(concat('42:sample:', CAST(fire_id AS VARCHAR))), fire_id LIMIT 100000
