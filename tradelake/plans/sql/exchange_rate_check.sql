SELECT line_id, declared AS declaration_date, pesos / dollars AS implied_rate,
       median(implied_rate) OVER (PARTITION BY declared) AS day_rate
FROM lines
WHERE declared IS NOT NULL AND pesos > 0 AND dollars > 0
QUALIFY round(abs(implied_rate / day_rate - 1), 14) > 0.1
