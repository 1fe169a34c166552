"""aerolens: air-traffic analytics over ADS-B state vectors on Apache Spark.

The library turns aircraft position reports polled around one airport into
validated, deduplicated staging rows and a set of marts (hourly traffic, daily
country distribution, inferred holding events and the live map of active
aircraft), with a data-quality gate in front of every publish.  Every
transformation is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so the same code serves batch backfills and Structured
Streaming micro-batches.
"""

from aerolens.config import AirportConfig, DEFAULT_CONFIG

__all__ = ["AirportConfig", "DEFAULT_CONFIG"]
