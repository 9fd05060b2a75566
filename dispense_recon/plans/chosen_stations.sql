-- One row per bin: the greatest of its rows.
SELECT *
FROM stations
QUALIFY row_number() OVER (
    PARTITION BY crib_bin ORDER BY crib DESC NULLS LAST, bin DESC NULLS LAST
) = 1
