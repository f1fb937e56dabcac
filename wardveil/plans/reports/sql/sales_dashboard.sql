WITH period (is_current, first_day, last_day) AS (
    VALUES (true, DATE '2022-06-18', DATE '2022-09-15'),
           (false, DATE '2022-03-20', DATE '2022-06-17')
),
figure AS (
    SELECT is_current,
           (count(DISTINCT doc_id) FILTER (doc_state = 'draft')
               + count(DISTINCT doc_id) FILTER (doc_state = 'sent'))::DOUBLE AS quotations,
           (count(DISTINCT doc_id) FILTER (doc_state = 'sale'))::DOUBLE AS orders,
           coalesce(sum(amount) FILTER (doc_state = 'sale'), 0)::DOUBLE AS revenue,
           revenue / nullif(orders, 0) AS average_order
    FROM period
    LEFT JOIN erp_line ON fact = 'sale' AND line_date::DATE BETWEEN first_day AND last_day
    GROUP BY is_current
)
SELECT kpi, max(value) FILTER (is_current) AS current_value,
       max(value) FILTER (NOT is_current) AS previous_value,
       100 * (current_value - previous_value) / nullif(previous_value, 0) AS change_pct
FROM figure
UNPIVOT INCLUDE NULLS (value FOR kpi IN (
    quotations, orders, revenue, average_order))
GROUP BY kpi
