"""linkscope: web-page and link analytics on Spark.

From a snapshot of fetched pages, linkscope extracts and normalises links,
measures each page, counts the links that point to every URL, crawls
breadth-first from seed URLs, trains a random forest that estimates a URL's
in-link count from its page measures, and answers whole tables of lookup
requests against a Parquet page store, computing only what is missing.

Every job is a DataFrame (or MLlib) plan; the only Python stage inside the
plans is the one HTML scan per page, an Arrow-batched pandas UDF.
"""

__all__ = ["schemas", "session"]
