-- Transactions with a known item.
SELECT trans_number, item FROM ${current_transactions} WHERE item IN (SELECT item FROM inventory)
