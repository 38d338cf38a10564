"""Physical plans: how many shuffles a pipeline takes and that it stays on the JVM."""

import re

import pytest

from gridloss.plans import behavior, ingest, location, loss, meter, monitoring


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(plan: str) -> int:
    """Shuffle exchanges of the rows themselves, counting a reused exchange once.

    Broadcasts are left out together with what builds them: bounded lists, such as
    how the series of very large entities are split.
    """
    found, below = 0, None
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if below is not None and depth > below:
            continue
        below = depth if "BroadcastExchange" in line else None
        found += bool(re.search(r"(?<!Broadcast)Exchange (hashpartitioning|rangepartitioning|SinglePartition)", line))
    return found


def test_meter_features_take_one_shuffle(spark, sf01):
    plan = executed_plan(meter.meter_features(spark, sf01))
    assert shuffles(plan) == 1


def test_behavior_features_take_two_shuffles(spark, sf01):
    # one for collapsing repeated telemetry hours, one for the per-transformer windows
    plan = executed_plan(behavior.behavior_features(spark, sf01))
    assert shuffles(plan) == 2


@pytest.mark.parametrize(
    "fn",
    [loss.transformer_loss_scores, loss.loss_features, meter.meter_findings, meter.raise_meter_alerts,
     behavior.behavior_alerts, ingest.validate_records, ingest.detections, location.map_feed,
     location.build_hotspots, monitoring.meter_status, monitoring.search_meter_alerts],
    ids=lambda f: f.__name__,
)
def test_no_python_evaluation(spark, sf01, fn):
    plan = executed_plan(fn(spark, sf01))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan and "MapInPandas" not in plan
