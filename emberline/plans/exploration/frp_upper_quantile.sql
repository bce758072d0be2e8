SELECT count(frp) AS n, any_value(cut) AS q97, count(*) FILTER (frp > cut + 1e-9) AS n_above
FROM (SELECT frp, quantile_cont(frp, 0.97) OVER () AS cut FROM {{featured}})
