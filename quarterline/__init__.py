"""quarterline: quarterly indicator analytics on Spark.

Landed statistical-cube extracts (pull records, long survey tables and wide
period tables, all measure cells as raw text) become typed quarterly series,
derived indicators, validation results and a published star schema. Every
operator takes and returns DataFrames and keys its work on the columns that
identify a series, so all areas and commodities are processed in one plan.

Sub-packages:

- ``functions``: column expressions (cell parsing, label normalisation,
  calendar keys).
- ``sources``: reading the landed tables, pull records and landing files,
  CSV sinks.
- ``operators``: DataFrame-in, DataFrame-out building blocks (reshaping,
  resampling, derivation, checks, profiles, reconciliation, star schema,
  questions, forecasting).
- ``plans``: whole jobs over a folder of landed tables, one per published
  output or check.
- ``streaming``: the incremental list of current files from a stream of
  pull records.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
