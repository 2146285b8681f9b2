"""Top-k similarity join: find each query's highest-scoring items without a full cross join.

Items are clustered into cells of similar vectors (``cells``). Each query is shuffled only to the
cells that may contain one of its top-k items (``index``) and scored there in bounded-size tiles
(``tiles``), using one of the ``measures``. ``peers`` builds on this to find nearest neighbors
within a table. For vectors with too many dimensions for cell pruning, ``sweep`` scores all pairs
in bounded memory. For low-dimensional vectors, a task searches its tile with a bounding-box
``tree``.

Vectors are stored in a ``values`` column; sparse vectors also have integer indices in ``dims``.
"""
