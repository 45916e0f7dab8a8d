"""apsis: Spark jobs for near-Earth-object close-approach feeds.

The package turns date-ranged, nested JSON feed responses into producer
messages, validates and conforms topic messages into a typed record table,
and runs batch and streaming reports over the result.  Every job is a
DataFrame transformation that Spark plans, partitions and shuffles.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
