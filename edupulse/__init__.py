"""edupulse: learning-analytics jobs on Spark.

Course-platform event logs become weekly student features; the features feed
dropout scoring, alerts, segmentation, recommendations, cohort forecasts,
drift and fairness monitoring, and the reports behind dashboards and APIs.

Every operator is a function from DataFrames to a DataFrame, so the whole
job is one lazy plan that Catalyst optimises and Spark distributes.
"""

__version__ = "0.1.0"
