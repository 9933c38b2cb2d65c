"""Column names shared by edge tables and distance tables.

``edge_1`` is the source vertex and ``edge_2`` the target vertex; neither is an edge id. A distance
table has the same columns as an edge table, so the output of one operator can feed the next.
"""

PAIR_COLUMNS = ["edge_1", "edge_2"]
EDGE_COLUMNS = [*PAIR_COLUMNS, "length"]
CSV_HEADER = ",".join(EDGE_COLUMNS)

INTEGER_EDGE_SCHEMA = "edge_1 bigint, edge_2 bigint, length bigint"
NAMED_EDGE_SCHEMA = "edge_1 string, edge_2 string, length double"

LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1
