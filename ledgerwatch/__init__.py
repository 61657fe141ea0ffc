"""ledgerwatch: fraud and risk analytics for payment transactions on Spark.

The package turns a raw mobile-money transaction feed into scored features, a small
warehouse (fact table, type dimension, customer/daily/hourly summaries, investigation
cases and views), answers executive, customer, risk, investigation and dashboard
questions over it, and renders prompts for batch narration by a caller-supplied
completion function.

Layout:

- ``sources``   reading the feed and the other inputs, writing tables and files
- ``functions`` column expressions: exact rounding, feature rules, prompt text
- ``operators`` reusable distributed building blocks (ranking, describe, merge,
                connected components, narration)
- ``plans``     the queries themselves, as ``DataFrame -> DataFrame`` functions
- ``streaming`` incremental versions of the fact load, daily summary and case edits
- ``jobs``      one function per query taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
