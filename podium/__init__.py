"""podium: Spark analyses of multi-sport games results.

The library turns the raw results file, the committee-code dimension and the
edition-host dimension into one typed fact table, and answers questions about
it as DataFrame transformations: participation by sex and event type, hosting
effects, leaderboards, country and sport ratios, medal revisions and streaming
versions of the main tables.

Layers:

* ``podium.functions``  column expressions (lenient casts, classifiers, tests)
* ``podium.operators``  reusable DataFrame shapes (roll-ups, top-k, arms)
* ``podium.sources``    reading raw files, the catalog and stored tables
* ``podium.plans``      the analyses, each a ``DataFrame -> DataFrame`` function
* ``podium.streaming``  Structured Streaming jobs over the same inputs
* ``podium.jobs``       ``(spark, source_dir) -> DataFrame`` entry points
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
