import pytest

from gridloss.plans import loss
from tests.oracle import assert_same, reference_sql

QUERIES = [
    ("meter_rollup", loss.meter_rollup),
    ("energy_balance", loss.energy_balance),
    ("loss_labels", loss.loss_labels),
    ("loss_rule_score", loss.loss_rule_score),
    ("loss_features", loss.loss_features),
]


@pytest.mark.parametrize("name,fn", QUERIES, ids=[q[0] for q in QUERIES])
def test_matches_reference_sql(spark, sf01, name, fn):
    assert assert_same(fn(spark, sf01), reference_sql(name), sf01) > 0
