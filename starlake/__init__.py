"""starlake: nested JSON documents from a REST API turned into a tested star schema on Spark.

Subpackages:

* ``functions``  -- column expressions (URL ids, lax JSON coercions, rounding, UTC dates).
* ``sources``    -- readers and writers: raw ledgers, the JSON-lines lake, listings, fetch logs.
* ``operators``  -- reusable DataFrame -> DataFrame operators (dedup, upsert, contracts, checks).
* ``plans``      -- the warehouse models, reports and monitors built from the operators.
* ``streaming``  -- Structured Streaming forms of the lake load, upsert and contract split.
* ``jobs``       -- ready-made jobs of ``(spark, data_dir)`` over a folder of input tables.
"""

__version__ = "0.1.0"
