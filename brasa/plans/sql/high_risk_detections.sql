SELECT fire_id, acq_date, hora, latitude, longitude, brightness, frp, confidence, satellite
FROM clean WHERE nivel_risco = 'Alto'
