"""gridloss: Spark jobs that find unexplained electricity losses on a distribution grid.

The package balances energy supplied by transformers against what their meters
record, builds rolling baselines per asset, scores meters and transformers with
explainable rules and MLlib models, raises and resolves alerts and ranks
geographic hotspots.  Every operator is a ``DataFrame -> DataFrame`` function;
``gridloss.plans`` wires them into jobs that read the stored tables.
"""

__all__ = ["config", "session"]
