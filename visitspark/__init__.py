"""Spark-native web-session analytics and visitor revenue prediction.

The package reads raw session exports (scalars plus JSON cells), cleans and
enriches them, builds session and visitor features, and fits, cross-validates
and stacks revenue models, all as DataFrame jobs that Spark partitions,
shuffles and optimises.

Layout:

* ``sources``   - readers and writers (typed session tables, the external
  report, zipped CSV, flat text, keyed feature and prediction stores).
* ``functions`` - column expressions (JSON leaves, text parsers, calendar
  fields, bucket rules, crosses, log target).
* ``operators`` - DataFrame operators (roll-ups, profiles, windows, encoders,
  folds, metrics, learners, selection, stacking, validation).
* ``plans``     - end-to-end jobs that read the tables of a data folder and
  return a result DataFrame.
* ``streaming`` - Structured Streaming ingest, running aggregates and upserts.
"""

__version__ = "0.1.0"
