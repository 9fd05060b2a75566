-- Per item, the issues that an alarm points to, with the lower Wilson bound of their share.
WITH counted AS (
    SELECT item, count(*) AS issues, count(f.trans_number) AS failed_issues,
           count(DISTINCT l.crib_bin) FILTER (f.trans_number IS NOT NULL) AS failing_bins
    FROM ${ledger_build} AS l
    LEFT JOIN (SELECT DISTINCT trans_number FROM ${nearest_issue_match}) AS f
        ON f.trans_number = l.trans_number
    WHERE l.trans_type = 'ISSUE'
    GROUP BY item
)
SELECT *, failed_issues / issues AS failure_rate,
       IF(failed_issues = 0, 0, (
           failure_rate + 1.96 ^ 2 / (2 * issues)
           - 1.96 * sqrt(failure_rate * (1 - failure_rate) / issues + 1.96 ^ 2 / (4 * issues ^ 2))
       ) / (1 + 1.96 ^ 2 / issues)) AS rate_lower_bound
FROM counted
