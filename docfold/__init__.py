"""docfold: keep nested search documents in step with normalized relational tables, on Spark.

The library folds a root table and its many-to-many link tables into one nested
document per key, works out which documents an edit to any related table affects,
upserts only those into a versioned index table, removes documents whose source
rows are gone, parses the responses of a bulk-indexing service, and exports the
changes as newline-delimited JSON, in batch or with Structured Streaming.

Every job is a DataFrame plan; nothing is collected to the driver except
bounded bookkeeping (a commit record, a handful of marks).
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
