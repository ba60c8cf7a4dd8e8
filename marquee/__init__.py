"""marquee: turn a normalised film catalogue into search-ready documents and keep them current.

The package is a set of DataFrame -> DataFrame functions plus a few jobs that write
and commit results:

* ``sources``   read the catalogue, the change feed, raw bulk files and the commit log
* ``operators`` joins, aggregations, change detection, validation, analysis, postings
* ``functions`` column expressions and the two stemmers used inside them
* ``sinks``     the document target, NDJSON export and bulk senders
* ``plans``     multi-step batch jobs (full build, incremental sync, index build)
* ``streaming`` Structured Streaming versions of the sync and validation jobs
* ``jobs``      one entry point per job, taking a Spark session and a table folder
"""

__version__ = "0.1.0"
