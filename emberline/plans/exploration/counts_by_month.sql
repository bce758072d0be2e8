SELECT mes, ['Jan', 'Fev', 'Mar', 'Abr', 'Mai', 'Jun', 'Jul', 'Ago', 'Set', 'Out', 'Nov', 'Dez'][mes] AS month_label,
       n, is_peak
FROM {{monthly_risk_profile}}
