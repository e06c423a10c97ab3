"""debitflow: Spark jobs for a debit-card data mart, its warehouse publishing and
monitoring, a keyed payment feed and a change-event replica.

Layout:
  sources/    readers for the landed extracts, lake, run log, API responses
  functions/  column expressions (amount parsing, flags, file-name dates)
  operators/  DataFrame -> DataFrame building blocks (mart, audits, keyed load,
              change apply, graph components)
  plans/      whole jobs: one function per published query, taking (spark, data_dir)
  streaming/  Structured Streaming versions of the feed, change and file jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
