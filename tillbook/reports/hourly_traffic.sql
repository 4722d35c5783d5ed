-- Each company's sales by weekday and hour.
WITH sales AS (
    SELECT *, timezone('America/Sao_Paulo', data) AS clock, count(*) OVER (PARTITION BY tenant, idempresa) AS n_company
    FROM venda WHERE NOT cancelado AND data IS NOT NULL
), with_peaks AS (
    SELECT *, count(*) OVER same_hour AS n_in_hour, count(DISTINCT caixa) OVER same_hour AS tills_in_hour
    FROM sales
    WINDOW same_hour AS (PARTITION BY tenant, idempresa, date_trunc('hour', clock))
)
SELECT tenant, idempresa, CAST(isodow(clock) AS INTEGER) AS weekday, CAST(hour(clock) AS INTEGER) AS hour_of_day,
       count(*) AS n_sales, CAST(coalesce(sum(valor), 0) AS DECIMAL(25, 2)) AS revenue,
       count(*) / max(n_company) AS share, max(n_in_hour) AS peak_sales, max(tills_in_hour) AS peak_tills
FROM with_peaks
GROUP BY 1, 2, 3, 4
