-- Every tenant with the bounds of its crib range and its state.
WITH parts AS (
    SELECT *,
           CASE WHEN regexp_full_match(crib_spec, ' *[0-9]{1,18} *(- *[0-9]{1,18} *)?')
                THEN string_split(crib_spec, '-') END AS ends
    FROM tenants
), numbers AS (
    SELECT *, CAST(trim(ends[1]) AS BIGINT) AS low, CAST(trim(ends[-1]) AS BIGINT) AS high
    FROM parts
)
SELECT tenant_id, tenant_name, crib_spec, emails, inactive,
       CASE WHEN low <= high THEN low END AS first_crib,
       CASE WHEN low <= high THEN high END AS last_crib,
       CASE WHEN low IS NULL OR low > high THEN 'rejected'
            WHEN inactive = 0 THEN 'active'
            ELSE 'inactive' END AS roster_state
FROM numbers
