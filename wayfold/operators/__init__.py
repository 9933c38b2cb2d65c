"""Graph operators implemented as DataFrame transformations.

Edge tables have the columns ``edge_1``, ``edge_2`` and ``length`` and may contain duplicate pairs. Vertex
tables have a ``vertex`` column. When an operator takes ``by``, those columns identify the graph that
each row belongs to, and all graphs are processed together in the same Spark jobs.
"""
