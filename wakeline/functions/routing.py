"""Routing keys and shard assignment for the message log."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod

from wakeline.functions.columns import ColumnOrName

# Routing key for records without an ICAO address.
DEFAULT_ROUTING_KEY = "None"
DEFAULT_SHARDS = 8


def routing_key(fallback: str | None = DEFAULT_ROUTING_KEY) -> Column:
    """Return the key that routes an aircraft's messages to one shard: its ICAO address, or ``fallback`` if null."""
    return coalesce("icao24", lit(fallback))


def shard_for_key(key: ColumnOrName, num_shards: int) -> Column:
    """Hash a routing key to a zero-based shard index."""
    return pmod(F.hash(key), lit(num_shards))
