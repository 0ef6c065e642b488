"""chequer: motor-racing timing feeds turned into validated session, lap and
driver-season tables, built from reusable Spark DataFrame operators.

Layers:

* ``chequer.sources``   raw Parquet tables, the API response log, a key-range REST source
* ``chequer.functions`` column expressions (enum mapping, exact half-up means, casts)
* ``chequer.operators`` generic table operators (best record, intervals, range lookup,
  conditional metrics, data-quality checks, key batches, load merges)
* ``chequer.plans``     the data products and analyses built from those operators
* ``chequer.streaming`` Structured Streaming versions of the lap builds
* ``chequer.jobs``      one ``(spark, root)`` entry point per job
"""

__version__ = "0.1.0"
