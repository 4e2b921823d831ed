"""tablelearn: feature preparation and supervised learning on Spark DataFrames.

The package turns raw tables (tabular, text and image arrays) into training
tables, fits linear, logistic and random-forest models with Spark MLlib, and
reports evaluation metrics as DataFrames.  Every step is a DataFrame plan that
Spark partitions and shuffles; only model-sized state reaches the driver.

Layout:

* ``sources``    -- declared table schemas, Parquet and CSV readers and writers
* ``functions``  -- Column-level helpers (tokens, split hashes, pixels, labels)
* ``operators``  -- DataFrame operators (dedup, latest report, splits, samples,
  vocabularies, indexers, least squares, metrics, profiles, validation)
* ``plans``      -- the end-to-end jobs over the incidents, tracts, passengers
  and digit tables
* ``streaming``  -- Structured Streaming versions of the incident and digit jobs
"""

__version__ = "0.1.0"
