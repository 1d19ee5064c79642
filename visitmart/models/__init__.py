"""Statistical models built on the star schema.

The feature columns have low cardinality, so every model is fitted to weighted aggregates (cells)
that Spark computes in one pass. This gives the same fit as training on individual visits, at a
cost that does not grow with the number of visits.
"""
