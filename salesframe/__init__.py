"""salesframe: a CRM analytics warehouse built on Spark DataFrames.

Subpackages:

* ``sources``   - raw table schemas, readers and static lookups
* ``functions`` - column expressions (keys, text normalisation, time zones)
* ``operators`` - reusable DataFrame -> DataFrame building blocks
* ``plans``     - the named jobs, each ``(spark, base_dir) -> DataFrame``
* ``loads``     - committed load targets: incremental append, upsert, snapshots
* ``streaming`` - Structured Streaming jobs with idempotent sinks
"""

__version__ = "0.1.0"
