"""Read the email template from an HTML file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_template_file(spark: SparkSession, path: str, template_name: str) -> DataFrame:
    """Read the UTF-8 file at `path` as a single-row `mail_templates` table."""
    text_df = spark.read.text(path, wholetext=True)
    return text_df.select(
        F.lit(template_name).alias("template_name"), F.col("value").alias("html")
    )
