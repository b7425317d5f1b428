"""thermoflow: Spark-native analytics for keyed sensor readings and text feeds.

The library is a set of ``DataFrame -> DataFrame`` operators (``thermoflow.operators``),
column expressions (``thermoflow.functions``), readers and writers
(``thermoflow.sources``), Structured Streaming jobs (``thermoflow.streaming``) and
ready-made jobs over the standard sensor and text tables (``thermoflow.plans``).
"""

__version__ = "0.1.0"
