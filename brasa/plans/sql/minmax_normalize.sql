SELECT fire_id, brightness_norm, frp_norm, bright_t31_norm, confidence_norm, latitude_norm, longitude_norm FROM clean
