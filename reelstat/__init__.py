"""reelstat: movie-catalogue and rating analytics on Spark DataFrames.

Every job is a function from DataFrames to a DataFrame, planned by Catalyst and
run by Spark; callers own the session and the paths.

Sub-packages:

* ``sources``   -- typed readers and writers for the catalogue, genre, rating and feed tables
* ``functions`` -- column expressions (release year, five-year period, word count, profit)
* ``operators`` -- reusable relational building blocks (group means, arg-max, joins, sketches)
* ``plans``     -- the analytical, quality and catalogue jobs built from the operators
* ``streaming`` -- Structured Streaming ingest and running statistics over rating messages
"""

__version__ = "0.1.0"
