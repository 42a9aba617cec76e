"""quarry: pattern mining over large tables with Spark.

Frequent itemsets, set similarity by banded MinHash, rating prediction
(item-based collaborative filtering, boosted trees and a blend), graph
communities (betweenness, label propagation, modularity)
and incremental BFR clustering, as DataFrame-in, DataFrame-out operators.

Layout:
  sources/    readers with declared schemas (Parquet and text) and report writers
  functions/  global ordering helpers shared by several operators
  operators/  table-level operators, one module per problem family
  plans/      ready-made jobs over a folder of tables, with reference SQL
  streaming/  the incremental clustering as a Structured Streaming job
  session.py  session building, lineage cutting, checked broadcasts
"""

__version__ = "0.1.0"
