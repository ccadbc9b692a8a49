-- executive_kpis_yoy: reference statement over the raw tables, default parameters.
WITH w AS (SELECT * FROM sale_records WHERE record_type = 'V' AND customer_id IS NOT NULL AND sale_date >= DATE '2025-01-01'), daily AS (
  SELECT sale_date, CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
    CAST(day(sale_date) AS INTEGER) AS day, channel,
    CAST(count(DISTINCT sale_id) AS BIGINT) AS sales, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue
  FROM (SELECT *, CASE WHEN sale_type IN ('APP', 'APP Tele Entrega') THEN 'APP' WHEN sale_type IN ('SITE', 'SITE Tele Entrega') THEN 'SITE' WHEN sale_type IN ('Venda Balcão', 'Venda Caixa', 'Auto Atendimento') THEN 'LOJA FÍSICA' WHEN sale_type IN ('Venda Tele Entrega', 'Tele Encaminhada Lojas', 'Tele Vizinhança', 'Venda Tele Entrega Central') THEN 'TELEVENDAS' ELSE 'OUTROS' END AS channel FROM w) GROUP BY sale_date, channel), period AS (SELECT CAST(date_trunc('month', max(sale_date)) AS DATE) AS p_start, max(sale_date) AS p_end FROM w),
pp AS (SELECT p_start, p_end, CAST(p_start - INTERVAL 1 YEAR AS DATE) AS q_start, CAST(p_end - INTERVAL 1 YEAR AS DATE) AS q_end FROM period),
k AS (SELECT *, CASE WHEN sales > 0 THEN CAST(revenue AS DOUBLE) / sales ELSE 0.0 END AS avg_ticket,
    CASE WHEN customers > 0 THEN CAST(sales AS DOUBLE) / customers ELSE 0.0 END AS frequency, CASE WHEN sales_prior > 0 THEN CAST(revenue_prior AS DOUBLE) / sales_prior ELSE 0.0 END AS avg_ticket_prior,
    CASE WHEN customers_prior > 0 THEN CAST(sales_prior AS DOUBLE) / customers_prior ELSE 0.0 END AS frequency_prior FROM
  (SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS revenue, CAST(coalesce(sum(sales), 0) AS BIGINT) AS sales FROM daily WHERE sale_date BETWEEN (SELECT p_start FROM pp) AND (SELECT p_end FROM pp)) r,
  (SELECT CAST(count(DISTINCT customer_id) AS BIGINT) AS customers FROM w WHERE sale_date BETWEEN (SELECT p_start FROM pp) AND (SELECT p_end FROM pp)) c,
  (SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS revenue_prior, CAST(coalesce(sum(sales), 0) AS BIGINT) AS sales_prior FROM daily WHERE sale_date BETWEEN (SELECT q_start FROM pp) AND (SELECT q_end FROM pp)) r_prior,
  (SELECT CAST(count(DISTINCT customer_id) AS BIGINT) AS customers_prior FROM w WHERE sale_date BETWEEN (SELECT q_start FROM pp) AND (SELECT q_end FROM pp)) c_prior)
SELECT revenue, revenue_prior, CASE WHEN revenue_prior > 0 THEN (CAST(revenue AS DOUBLE) / CAST(revenue_prior AS DOUBLE) - 1) * 100 ELSE 0.0 END AS revenue_change_pct,
  sales, sales_prior, customers, customers_prior, CASE WHEN customers_prior > 0 THEN (CAST(customers AS DOUBLE) / CAST(customers_prior AS DOUBLE) - 1) * 100 ELSE 0.0 END AS customers_change_pct,
  avg_ticket, avg_ticket_prior, CASE WHEN avg_ticket_prior > 0 THEN (CAST(avg_ticket AS DOUBLE) / CAST(avg_ticket_prior AS DOUBLE) - 1) * 100 ELSE 0.0 END AS avg_ticket_change_pct,
  frequency, frequency_prior, CASE WHEN frequency_prior > 0 THEN (CAST(frequency AS DOUBLE) / CAST(frequency_prior AS DOUBLE) - 1) * 100 ELSE 0.0 END AS frequency_change_pct FROM k
