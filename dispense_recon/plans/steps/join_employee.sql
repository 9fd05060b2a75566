-- Transactions with their employee.
SELECT t.trans_number, e.*
FROM ${current_transactions} AS t
JOIN ${chosen_employees} AS e ON e.employee_id = t.issued_to
