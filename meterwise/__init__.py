"""meterwise: smart-meter analytics on Apache Spark.

The library turns whole-home electricity readings into per-appliance usage
estimates.  It is organised as plain ``DataFrame -> DataFrame`` operators that
compose into four jobs:

* replicate  - page a source reading table into a keyed, day-partitioned lake
  replica and record every page in a ledger (``plans.replicate``);
* reconcile  - compare a source table with its replica day by day
  (``plans.reconcile``);
* featurize  - clean readings, derive nine features per quarter-hour slot and
  build 96-slot feature windows per meter, in batch or as a stream
  (``plans.featurize``, ``streaming.featurize``);
* score      - run a user-supplied sequence model over the windows and reshape
  its output into per-appliance usage rows (``plans.score``,
  ``streaming.score``).
"""

__version__ = "0.1.0"
