-- One row per employee: the greatest of its rows.
SELECT *
FROM employees
QUALIFY row_number() OVER (
    PARTITION BY employee_id ORDER BY cost_center DESC NULLS LAST, job_role DESC NULLS LAST
) = 1
