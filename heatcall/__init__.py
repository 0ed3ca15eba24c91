"""heatcall: how emergency calls vary with outdoor temperature, as Spark jobs.

The package cleans raw call records and hourly station readings, gives each
call the temperature of its reading hour, and reports exposure-adjusted
ratios, z-scores, percentages and summaries by condition label, postal code
and month.  Every step is a ``DataFrame -> DataFrame`` function so the
pipeline composes with ``DataFrame.transform`` and runs unchanged from a
laptop to a large cluster.

Subpackages:

* ``functions`` - column expressions (parsing, snapping, buckets).
* ``operators`` - DataFrame steps (cleaning, the time join, matrices, audits).
* ``sources``   - readers and writers (tables, CSV extracts, workbooks,
  checkpoints).
* ``plans``     - the study's reports as jobs of ``(spark, data_dir)``.
* ``streaming`` - the same cleaning and counting as Structured Streaming jobs.
"""

__all__ = ["config"]
