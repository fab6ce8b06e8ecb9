"""pulsegrid: clickstream and change-data-capture analytics on Spark DataFrames.

Page logs become daily active-device records; database change feeds become
up-to-date dimension tables and per-table fact streams; database snapshots
bootstrap the dimensions. Every transformation is a DataFrame -> DataFrame
function shared by batch jobs and Structured Streaming queries.
"""

__version__ = "0.1.0"
