"""caseledger: a PySpark warehouse for public-health case-count feeds.

Raw feeds (an HTTP summary API, JSON-lines objects in a bucket and CSV members of
ZIP archives) are normalised to two staging tables, projected into two star
schemas and audited.  Every step is a DataFrame transformation, so Catalyst plans
the whole pipeline and the work scales with the cluster.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
