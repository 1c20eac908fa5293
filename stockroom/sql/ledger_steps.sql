-- Summed stock history per outlet, product, status and time.
SELECT * FROM ledger_steps
