"""heatkit: Spark DataFrame jobs that turn the raw records of a steel converter shop
into one feature row per heat, find similar earlier heats, and train, evaluate and apply
boosted-tree regressors for the end-of-blow temperature and carbon content.

Subpackages:

- ``sources``   typed readers and writers for the nine heat tables
- ``functions`` column expressions (time arithmetic, recodes, safe division)
- ``operators`` generic DataFrame operators (interval joins, pivots, resampling,
  global ordering, neighbour search, checks, MLlib model helpers)
- ``plans``     the steel-shop jobs built from those operators, one function per job
- ``streaming`` Structured Streaming versions of the per-heat aggregates
"""

__version__ = "0.4.0"
