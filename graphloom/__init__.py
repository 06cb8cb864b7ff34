"""graphloom: property-graph analytics and batch table migration on stock Spark.

Graphs are a pair of DataFrames (vertices with ``id``, edges with ``src`` and
``dst``). Every operator is written with the DataFrame API so that Catalyst
plans it and the work is partitioned and shuffled across the cluster; nothing
is brought to the driver beyond convergence scalars.
"""

from graphloom.operators.graph import Graph

__all__ = ["Graph"]
