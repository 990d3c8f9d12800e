"""tripmill: Bronze, Silver and Gold processing of raw taxi-trip feeds on Spark.

Start with :class:`tripmill.plans.flow.TripFlow` (every stage as a lazy
DataFrame), :func:`tripmill.plans.layers.full_refresh` (the stored layers) or
:class:`tripmill.streaming.jobs.StreamingFlow` (the same layers as streams).
"""

__version__ = "0.1.0"
