"""voltlake: utility meter data pipelines on Apache Spark.

The package turns raw service point, meter and interval-reading feeds from
differently shaped utilities into one conformed model, removes duplicates in
file order, builds an enriched usage fact with address masking, rolls usage up
into calendar periods (total, count, peak and lowest reading with their
times), and reports data quality.  Every step is a DataFrame transformation
built from Spark SQL expressions, so Catalyst plans it and the work runs on the
executors.

Layout:

* ``sources``   - landing feeds (Parquet landing tables, CSV drops)
* ``functions`` - column expressions: null tokens, parsing, buckets, masking
* ``operators`` - table operators: conform, dedup, joins, rollups, quantiles,
  merges
* ``plans``     - the layer builds and jobs (standardized, product,
  experience, data quality, incremental merges)
* ``streaming`` - Structured Streaming jobs over arriving drop files
"""

__version__ = "0.1.0"
