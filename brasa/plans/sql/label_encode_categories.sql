SELECT fire_id, estacao_enc, periodo_dia_enc, nivel_risco_enc, daynight_enc, satellite_enc FROM clean
