"""Size thresholds for selecting execution strategies. They never affect results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer setting that can be overridden in the Spark session configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a table that is broadcast instead of shuffled. Its in-memory hash table is
# about three times this size.
BROADCAST_BYTES = IntSetting("spark.concilio.broadcastBytes", 32 * 1024 * 1024)
# A join key with more rows than this is treated as skewed and split across several tasks.
HOT_KEY_ROWS = IntSetting("spark.concilio.hotKeyRows", 1_000_000)
# A similarity-join signature shared by more names than this is treated as skewed and split across a grid of tasks.
HOT_SIGNATURE_ROWS = IntSetting("spark.concilio.hotSignatureRows", 16_384)
# Size of the signatures that each task of a text join holds in its hash table.
TILE_BYTES = IntSetting("spark.concilio.tileBytes", 96 * 1024 * 1024)
# Number of similar pairs that each task processes per clustering pass.
CLUSTER_BLOCK_PAIRS = IntSetting("spark.concilio.clusterBlockPairs", 250_000)
