"""tallystar: a layered, incremental payments warehouse built on Spark.

Staged card payments flow into a star schema (client and merchant dimensions,
a fact table with exact rouble amounts), then into two marts (daily per city
and category, and per client), and into a denormalised serving table that is
partitioned by month and sorted for selective reads.  Every step is a Spark
DataFrame job; checks reconcile counts, totals and keys between the layers.
"""

__version__ = "0.1.0"
