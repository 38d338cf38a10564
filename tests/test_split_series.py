"""Feature tables are the same whether hot entities are split into chunks or not."""

import pytest
from pyspark.sql import functions as F

from gridloss.operators.series import SPLIT_ROWS_CONF
from gridloss.plans import behavior, loss, meter


def _rounded(df):
    return df.select([F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])


@pytest.mark.parametrize("fn", [meter.meter_features, behavior.behavior_features, loss.loss_features],
                         ids=["meter_features", "behavior_features", "loss_features"])
def test_split_equals_whole(spark, sf01, fn):
    spark.conf.set(SPLIT_ROWS_CONF, "300")
    try:
        split = _rounded(fn(spark, sf01)).collect()
    finally:
        spark.conf.unset(SPLIT_ROWS_CONF)
    whole = _rounded(fn(spark, sf01)).collect()
    assert len(split) == len(whole) > 0
    assert sorted(map(tuple, split)) == sorted(map(tuple, whole))
