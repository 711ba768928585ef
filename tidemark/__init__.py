"""tidemark: a change-data-capture engine on Spark.

Given a change log of inserts, updates and deletes and a target table, tidemark
finds how far the target has been loaded, extracts the newer changes, reduces
them to net deletes and upserts per key and merges them into the target. It also
runs named SQL statements on Spark and reports how each one ended, and profiles
change logs and statement logs.

Every operator is a plain DataFrame transformation: no Python UDFs in hot paths,
no driver-side loops over data, and per-key work expressed as aggregations and
joins so that one hot key never lands whole in one task.
"""

from tidemark.spec import ChangeSpec

__all__ = ["ChangeSpec"]
