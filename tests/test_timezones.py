"""Results defined in UTC do not change with the session time zone."""

import pytest

from comparison import assert_same
from tidemark.jobs import operations, silver


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Tokyo"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (silver.audit_columns, silver.AUDIT_COLUMNS_SQL),
        (operations.feed_arrival_lateness, operations.FEED_ARRIVAL_LATENESS_SQL),
        (operations.quality_trend_daily, operations.QUALITY_TREND_DAILY_SQL),
    ],
    ids=["audit_columns", "feed_arrival_lateness", "quality_trend_daily"],
)
def test_utc_results_in_other_zones(spark, odd, zone, job, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert_same(job(spark, odd), sql, odd)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
