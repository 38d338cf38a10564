from datetime import datetime, timedelta

from gridloss.operators.ingest import screen_posts
from gridloss.session import hashed_lookups

START = datetime(2024, 1, 1)


def test_posted_keys_are_looked_up_without_sorting_the_stored_readings(spark):
    # readings invented for the test: hour 5 is stored, and hour 200 is posted twice
    stored = spark.createDataFrame([("m1", START + timedelta(hours=h)) for h in range(100)], "meter_id string, timestamp timestamp")
    posts = [(i, START, None, "m1", START + timedelta(hours=h)) for i, h in enumerate((5, 200, 200, 201))]
    posts = spark.createDataFrame(posts, "post_id long, received_at timestamp, reject_reason string, meter_id string, timestamp timestamp")
    limits = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = spark.conf.get(limits[0])
    for limit in limits:
        spark.conf.set(limit, "-1")  # as if both sides were too large to broadcast
    try:
        with hashed_lookups(spark):
            screened = screen_posts(posts, spark.createDataFrame([("m1",)], "meter_id string"), stored)
            reasons = {r.post_id: r.reject_reason for r in screened.collect()}
    finally:
        spark.conf.set(limits[0], before)
        spark.conf.unset(limits[1])
    assert reasons == {0: "duplicate", 1: None, 2: "duplicate", 3: None}
    plan = screened._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    lookups = [line for line in plan.splitlines() if "LeftSemi" in line]
    assert lookups and all("ShuffledHashJoin" in line for line in lookups)
