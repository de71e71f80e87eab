"""dinerlens: restaurant and review analytics on Spark.

The package turns landed listing-service responses and CSV snapshots of
venues and their reviews into flat tables, stages and labels them, scores
each venue in a mart, checks data quality and builds report aggregates.
Every operator is a DataFrame -> DataFrame or Column -> Column function, so
Catalyst plans, prunes and pushes down the whole chain.
"""

__version__ = "0.1.0"
