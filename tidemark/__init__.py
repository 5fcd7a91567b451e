"""tidemark: listing ETL and data-quality jobs expressed as Spark DataFrame plans.

The library turns raw property-listing feeds into a checked silver table and a
star-schema gold layer, and evaluates data-quality rules as distributed Spark
aggregations.  Every function takes and returns DataFrames (or writes them),
so Catalyst plans each job as a whole.
"""

__version__ = "0.1.0"
