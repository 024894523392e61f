SELECT fire_id, latitude, longitude, brightness, frp FROM clean
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND brightness IS NOT NULL AND frp IS NOT NULL
