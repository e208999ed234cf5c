"""panelfx: treatment-effect estimation on panels and fraud analytics on card
transactions, written as Spark DataFrame jobs.

Subpackages:

* ``sources``   - readers for the landed tables and raw CSV exports, and sinks.
* ``operators`` - DataFrame-to-DataFrame building blocks (panel validation,
  features, effects, bootstrap, transaction preparation and models).
* ``functions`` - column expressions, distributed statistics and the small
  NumPy network used inside Arrow-batched tasks.
* ``plans``     - end-to-end jobs that read tables from a folder and return
  result DataFrames, plus the SQL used to test them.
* ``streaming`` - Structured Streaming jobs over the transaction feed.
"""

__version__ = "0.1.0"
