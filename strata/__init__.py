"""strata: bronze, silver and gold batch and streaming jobs for client, address and product feeds.

Every job is built from Spark DataFrame expressions so that Catalyst can push filters into the
scans, prune columns and plan the shuffles; see README.md for the module map.
"""

__version__ = "0.1.0"
