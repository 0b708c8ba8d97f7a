"""loom: batch and streaming analytics on Spark for follower graphs, adjacency
graphs, sparse matrices, 2-D point sets and keyed tables.

Every operator is a function from DataFrames to DataFrames built from Spark's
built-in expressions, so Catalyst plans it and Tungsten runs it. Iterative
algorithms (breadth-first partitioning, k-means) drive one lazy plan per round
from the Spark driver and cut lineage by writing each round to a stage table.
"""

__version__ = "0.1.0"
