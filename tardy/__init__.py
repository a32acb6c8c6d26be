"""tardy: delay-report analytics on Spark.

Cleans school-bus delay reports (free-text durations, event times) into an
``incidents`` table and computes, over event-time windows, mean delay per
borough, the most frequent delay reasons per time-of-day slot and a weighted
ranking of bus companies. Every job is a DataFrame-to-DataFrame function built
from Spark's own expressions, so the same logic runs in batch over whole tables
and in Structured Streaming over topic feeds.
"""

__version__ = "0.1.0"
