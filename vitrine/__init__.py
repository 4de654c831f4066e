"""vitrine: a PySpark engine for e-commerce interaction data.

It turns a raw click log into weighted user-item interactions, profiles the
log, prunes sparse users and items with an iterative k-core filter, samples,
scales, re-indexes and splits the interactions reproducibly, trains and scores
a global-mean baseline and an embedding + MLP recommender across a cluster,
and evaluates, compares and promotes model versions kept in tracker tables.

Every operator is a DataFrame -> DataFrame function; nothing that grows with
rows, users or items is collected to the Spark driver.
"""

__version__ = "0.1.0"
