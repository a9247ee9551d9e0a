"""kitchenledger: load and analyse food-delivery platform exports on Spark.

The library turns raw CSV exports from several delivery platforms into canonical
restaurant, order and rating tables (layout detection, declarative column
cleaning, restaurant resolution, keyed merges, load audit) and reports on them
(revenue, failure rates, outliers, time patterns, reviews). Every job is a
DataFrame -> DataFrame function so Catalyst plans the whole pipeline.
"""

from kitchenledger.session import build_session, checkpoint_root
from kitchenledger.sources.tables import Tables, load_tables

__all__ = ["Tables", "build_session", "checkpoint_root", "load_tables"]
