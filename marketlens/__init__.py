"""marketlens: compare countries as expansion markets with Spark DataFrames.

The library loads a country register with its cities, spoken languages and a feed of
revised indicators, validates them, scores, segments and ranks markets and regions,
and publishes the results as named views and written tables. Every analysis is a lazy
DataFrame function; nothing is collected to the driver except one-row statistics.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "jobs"]
