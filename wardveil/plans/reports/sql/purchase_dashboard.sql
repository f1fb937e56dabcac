WITH period (is_current, first_day, last_day) AS (
    VALUES (true, DATE '2022-06-18', DATE '2022-09-15'),
           (false, DATE '2022-03-20', DATE '2022-06-17')
),
figure AS (
    SELECT is_current,
           coalesce(sum(amount), 0)::DOUBLE AS spend,
           count(DISTINCT doc_id)::DOUBLE AS orders,
           count(line_id)::DOUBLE AS lines,
           coalesce(sum(quantity), 0)::DOUBLE AS quantity,
           spend / nullif(orders, 0) AS average_order,
           sign(avg(days_to_receive)) * ceil(abs(avg(days_to_receive))) AS days_to_receive,
           sign(avg(days_to_confirm)) * ceil(abs(avg(days_to_confirm))) AS days_to_confirm
    FROM period
    LEFT JOIN erp_line ON fact = 'purchase' AND line_date::DATE BETWEEN first_day AND last_day
    GROUP BY is_current
)
SELECT kpi, max(value) FILTER (is_current) AS current_value,
       max(value) FILTER (NOT is_current) AS previous_value,
       100 * (current_value - previous_value) / nullif(previous_value, 0) AS change_pct
FROM figure
UNPIVOT INCLUDE NULLS (value FOR kpi IN (
    spend, orders, lines, quantity, average_order, days_to_receive, days_to_confirm))
GROUP BY kpi
