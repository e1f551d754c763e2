"""cardpanel: credit-behaviour analytics on Apache Spark.

Card accounts and monthly statements are reshaped into a user x period
panel, behavioural features are computed and published to an offline
table and an online key/value snapshot, default models are trained and
compared, score drift is monitored and loan requests are scored, in batch
or as Structured Streaming jobs.
"""

__version__ = "0.1.0"
