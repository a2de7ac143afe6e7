"""cardwright: a Spark-native pipeline that turns a paged JSON card API into a searchable catalog.

Layers:

* ``functions``  -- Column expressions (JSON parsing, headers, links, dates, search patterns, documents).
* ``operators``  -- DataFrame -> DataFrame building blocks (unnest, fill, curate, crawl checks, search).
* ``sources``    -- readers and writers (recorded responses, dated snapshot zones, the served collection,
  a partitioned paged-API data source).
* ``plans``      -- composed jobs over a folder of tables (ingest, curate, export, refresh, search).
* ``streaming``  -- Structured Streaming versions of curate, ingest and batch search.
"""

from cardwright.spec import CatalogSpec, DEFAULT_SPEC

__all__ = ["CatalogSpec", "DEFAULT_SPEC"]
