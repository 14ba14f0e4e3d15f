"""marquee: clean, reconcile, profile and load messy multi-source tables on Spark.

Every operator is a DataFrame-to-DataFrame transformation (or a Column
expression) built from native Spark SQL functions, so Catalyst can prune,
push down and code-generate the whole plan.  The film-catalog jobs in
``marquee.plans`` show the operators composed end to end.
"""

__version__ = "0.1.0"
