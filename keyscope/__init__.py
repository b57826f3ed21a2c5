"""keyscope: key profiling and lookup-table discovery on Spark.

Given a registry of ingestion jobs, a database catalog and the exported source
tables, keyscope builds the list of tables to profile, counts the rows and
distinct values of every key-like column, links each column to the primary key
it names, scores and classifies the primary keys that look like shared lookup
tables, keeps the stored profile current with a change-aware upsert and reports
the lookup candidates that nobody has registered yet.

Everything is expressed with DataFrame operations so that Catalyst can push
filters and projections into the scans and plan the shuffles.
"""

from keyscope.config import DiscoveryConfig, RegistryConfig

__all__ = ["DiscoveryConfig", "RegistryConfig"]
__version__ = "0.1.0"
