"""reviewlake: batch and streaming Spark jobs for business-review feeds.

The library turns raw feeds of businesses, users, reviews, tips and check-ins
into typed tables, re-nests them into clean documents, audits keys and value
domains, answers rating and engagement questions, discovers functional
dependencies and mines frequent category sets and association rules per city.
Every job is a DataFrame plan that Spark optimises and distributes.
"""

__version__ = "0.1.0"
