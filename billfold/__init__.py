"""billfold: clean and consolidate customer and billing exports on Spark.

The library turns raw, all-text exports of an account and billing system into
consolidated tables:

* ``functions``  column expressions: key rules, amount parsing, CSV field splitting.
* ``sources``    Parquet and delimited-text readers, versioned CSV writers, raw export lines.
* ``operators``  DataFrame -> DataFrame building blocks: key cleaning, email grouping and
                 master election, remapping facts to masters, parent checks, graph
                 walks, sketches and account matching.
* ``plans``      the table specifications and the whole jobs built from the operators.
* ``streaming``  incremental versions of cleaning, remapping, parent checks and upserts.

Every operator is written with the DataFrame API so Catalyst can push filters into
the scans, prune columns and pick join strategies; no operator collects data to the
Spark driver.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
