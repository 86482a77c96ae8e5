-- Distinct accounts whose owner is missing from the customer master.
SELECT DISTINCT book, account_id, customer_id FROM (
    SELECT 'deposit' AS book, account_id, customer_id FROM deposit_accounts
    UNION ALL SELECT 'loan', account_id, customer_id FROM loan_accounts) u
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
