"""vigia: Spark-native analytics for disease-surveillance notifications and job-run metrics.

The library has two halves:

* notification analytics: load weekly notification extracts (bronze), validate and
  deduplicate them into silver, and aggregate silver into weekly gold marts by state and
  age band, plus quality profiles, analyses and risk models;
* run-metrics analytics: parse metrics text reports, JSON run records and Spark event
  logs into tables, and summarise them across repeated runs.

Every operator is a DataFrame-to-DataFrame transformation built from Spark's built-in
expressions, so the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
