"""hirescope: job-market analytics on Apache Spark.

Landed job-board responses become clean, deduplicated tables of postings,
companies and skills; titles are classified by role family and seniority;
skills are extracted from descriptions; and snapshot and analytical queries
(skill demand and momentum, company hiring signals, salary percentiles,
market summaries, search and paging) run as DataFrame-in, DataFrame-out
operators.

Subpackages:

* ``sources``   - table loading and the ten feed parsers
* ``functions`` - column-expression helpers (text, numbers, rule tables)
* ``operators`` - cleaning, enrichment, identity, snapshots and queries
* ``plans``     - multi-step jobs that write: ingestion, snapshot refresh
* ``streaming`` - Structured Streaming variants of ingestion and counts
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
