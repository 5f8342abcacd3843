"""Date-based train/test splits, so that models are evaluated on days after their training data."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEST_DAYS = 7


def get_latest_date(df: DataFrame) -> datetime.date | None:
    """Return the latest `report_date` in a DataFrame."""
    return df.agg(F.max("report_date")).first()[0]


def is_test_day(
    latest_date: datetime.date | None, test_days: int = TEST_DAYS
) -> Column:
    """Return whether a row falls within the last `test_days` dates ending on `latest_date`."""
    return F.datediff(F.lit(latest_date), "report_date") < test_days
