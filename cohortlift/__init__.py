"""cohortlift: measure whether an opt-in feature changed user outcomes, on Spark.

The package turns a click stream and per-session site facts into exposed and
unexposed cohorts, rolls up per-user revenue and funnel metrics, fits propensity
models with Spark ML, pairs similar users by propensity score (with or without
reuse of controls), and compares the arms before and after pairing with means,
rank tests and proportion tests.  Every step is a DataFrame transformation, so
the same code runs on a laptop or on a cluster.

Layout:
    sources/    declared-schema readers, CSV exports and imports, merges
    functions/  Column expressions (text, time, statistics)
    operators/  DataFrame -> DataFrame building blocks
    plans/      named end-to-end jobs over a data folder
    streaming/  Structured Streaming jobs with checkpointed state
"""

__all__ = ["config"]
