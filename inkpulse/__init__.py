"""inkpulse: engagement analytics for a blogging platform on Apache Spark.

Snapshots the platform's operational tables into a JSON lake, counts views,
likes, shares and comments by post, author, user and tag, scores articles with
a time-decayed trending score and answers the platform's reports, all as
DataFrame functions that Catalyst plans and Spark runs at scale.
"""

__version__ = "0.1.0"
