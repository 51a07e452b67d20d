"""tierline: a layered batch warehouse built on Spark DataFrames.

Raw extracts of a relational order system are loaded into a date-partitioned raw layer
(full snapshots or increments), cleaned into audited detail facts and dimensions, kept
within a partition retention policy, and published as reports.  Every step is a
DataFrame transform or a Spark write; only scalar marks and partition names ever come
back to the Python driver.
"""

__version__ = "0.1.0"
