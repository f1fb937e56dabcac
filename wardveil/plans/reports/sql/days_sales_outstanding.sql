WITH movement AS (
    SELECT entry_value AS kind, year(line_date) = 2022 AS this_year,
           coalesce(debit, 0) - coalesce(credit, 0) AS net
    FROM erp_line
    JOIN master_data ON entity = 'ledger_account' AND row_id = ledger_account_id
    WHERE fact = 'ledger' AND doc_state = 'posted' AND year(line_date) <= 2022
)
SELECT 2022 AS fiscal_year,
       coalesce(sum(net) FILTER (kind = 'asset_receivable'), 0)::DOUBLE AS receivable,
       coalesce(-sum(net) FILTER (kind = 'income' AND this_year), 0)::DOUBLE AS income,
       coalesce(sum(net) FILTER (kind = 'expense_direct_cost' AND this_year), 0)::DOUBLE
           AS direct_cost,
       round(receivable * 365 / nullif(income - direct_cost, 0))::BIGINT AS dso_days
FROM movement
