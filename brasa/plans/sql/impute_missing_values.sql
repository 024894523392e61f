SELECT * FROM imputed
