"""Client-analytics marts on Apache Spark.

The package turns a bank's monthly client tables (revenue, churn scores,
segmentation runs, business segments, lifetime-value projections, addresses
and campaign transition matrices) into dashboard tables and analyses.

Layout:

* ``sources``   - reading and checking the eight inputs, table sinks, merges.
* ``functions`` - column expressions (flags, profit, month arithmetic, ids).
* ``operators`` - reusable DataFrame steps (anchors, windows, joins, sketches).
* ``plans``     - the marts and analyses, DataFrame in and DataFrame out.
* ``streaming`` - Structured Streaming versions of the revenue aggregates.
* ``jobs``      - one ``(spark, data_dir)`` function per published query.
* ``steps``     - the marts' building steps as ``(spark, data_dir)`` jobs.
"""

__version__ = "0.1.0"
