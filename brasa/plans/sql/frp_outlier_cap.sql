SELECT CAST(count(frp) AS BIGINT) AS n, quantile_cont(frp, 0.97) AS frp_p97 FROM clean
