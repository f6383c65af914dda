"""feedweave: news-feed syndication as Spark jobs.

Publishers' XML feeds are split into items, gated against stored state,
normalized into stories and posts, fanned out to subscribing sites and
planned as delivery requests, with ledgers that suppress repeats.

Subpackages:
  sources    reading the configuration dump, stored state and fetched pages;
             writing versioned state, error rows and request tables
  functions  column expressions (keys, hashes, slugs, dates, JSON) and the
             vectorized XML helpers
  operators  DataFrame-in, DataFrame-out building blocks of the pipeline
  plans      runnable jobs over a folder of tables: (spark, data_dir) -> DataFrame
  streaming  the same jobs under Structured Streaming
"""

__version__ = "0.1.0"
