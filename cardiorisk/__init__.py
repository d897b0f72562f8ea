"""cardiorisk: ten-year heart-disease risk modelling as Spark jobs.

The package profiles a labelled cohort, tests hypotheses, fits leakage-safe
feature transforms, splits and rebalances classes, trains and compares binary
classifiers, chooses decision thresholds, explains and monitors models, and
scores new records in batch or as a stream.  Every step is a DataFrame job, so
the same code runs on a laptop and on a cluster.

Layout:

* ``sources``   -- table readers with fixed schemas, request parsing, CSV and
                   bundle storage.
* ``functions`` -- reusable column expressions (feature rules, hashing draws,
                   statistical distribution functions).
* ``operators`` -- DataFrame-to-DataFrame building blocks (profiling,
                   transforms, metrics, splits, neighbours, models).
* ``plans``     -- the named jobs: each takes ``(spark, data_dir)`` and
                   returns a DataFrame.
* ``streaming`` -- the Structured Streaming scoring service.
"""

__all__ = ["session"]
