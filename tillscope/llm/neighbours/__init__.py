"""Approximate nearest neighbours by cosine similarity, using Gaussian projections and a kd-tree.

Based on Sun et al. (2014), "SRS: Solving c-Approximate Nearest Neighbor Queries in
High Dimensional Euclidean Space with a Tiny Index". Under m Gaussian projections, a projected
squared distance is the true one times a chi-squared variable with m degrees of freedom. Candidates
are scored exactly in order of projected distance, until any vector nearer than the k-th best would
have been found with the requested confidence.

The top levels of the tree partition the vectors in Spark (``search``), and each task builds and
traverses its own subtree (``blocks``).
"""
