-- Rows read from each input table, repeats and nulls included.
SELECT 'customers' AS table_name, count(*) AS rows FROM customers
UNION ALL SELECT 'branches', count(*) FROM branches
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'deposit_accounts', count(*) FROM deposit_accounts
UNION ALL SELECT 'loan_accounts', count(*) FROM loan_accounts
UNION ALL SELECT 'deposit_snapshots', count(*) FROM deposit_snapshots
UNION ALL SELECT 'loan_snapshots', count(*) FROM loan_snapshots
