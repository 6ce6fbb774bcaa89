"""brook: stream and table analytics written as Spark DataFrame jobs.

The package turns a small family of classic stream-processing jobs (word
counts, keyed running aggregates, time, session and count windows, keyed
state, watch-list lookups and a card-fraud detector) into composable
``DataFrame -> DataFrame`` functions.  Arrival order and processing time are
explicit columns (``seq`` and ``arrival_ts``), so every job gives the same
answer as a batch over stored data and as a replayed stream.

Layout:

* ``brook.sources``   readers and writers (text, landing folders, broker logs, sinks)
* ``brook.functions`` column expressions (line parsing, tokenizing, rendering)
* ``brook.operators`` reusable relational operators (running aggregates, windows,
  joins with strategy requests, routing, upserts, iteration, sketches)
* ``brook.plans``     the jobs, one module per data domain
* ``brook.streaming`` Structured Streaming forms with checkpointed state
"""

__version__ = "0.1.0"
