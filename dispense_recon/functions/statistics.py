"""Statistical functions for count data."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def wilson_lower_bound(successes: Column, trials: Column, z: float = 1.96) -> Column:
    """Return the lower bound of the Wilson score interval for `successes` out of `trials`."""
    margin = z * F.sqrt(successes * (1 - successes / trials) + z * z / 4)
    return F.when(
        successes > 0, (successes + z * z / 2 - margin) / (trials + z * z)
    ).otherwise(0.0)
