"""Refreshing stored scores, and cases drawn from them."""

import os

import pytest

from gridloss.operators import data_quality
from gridloss.sources.tables import Tables
from tests.oracle import assert_same, reference_sql


def _files(folder):
    return {os.path.join(at, f) for at, _, names in os.walk(folder) for f in names if f.startswith("part-")}


@pytest.mark.parametrize("part", ["minute", "month"])
def test_summaries_of_parts_merge(spark, sf001, part):
    t = Tables(spark, sf001)
    by_part = data_quality.meter_data_quality(t.meter_readings, t.meters, part=part)
    assert_same(by_part, reference_sql("meter_data_quality"), sf001)
