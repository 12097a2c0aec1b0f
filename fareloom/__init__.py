"""fareloom: a PySpark engine for loading and analysing monthly taxi-trip deliveries.

Raw monthly trip files land with a delivery listing; fareloom resolves the
deliveries in force, validates trip times, recompresses and publishes clean
files, loads month-partitioned staging and fact tables with lineage, quality
gates and an audit log, and builds a daily revenue mart by vendor and payment
type.  Everything is expressed with Spark's DataFrame, SQL and Structured
Streaming APIs so Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"
