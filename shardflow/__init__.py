"""shardflow: Spark-native operators for sharded, ordered record streams.

The library reads shards of a record stream (landed as Parquet, or pulled
from a cursor-based service), turns payloads into typed rows, retries
failing records and sets aside those that keep failing, follows shard
splits and merges, and works out from delivery receipts where each shard
can safely resume.

Every operator is a function from DataFrames to a DataFrame, so Catalyst
plans, prunes and pushes down the whole job; jobs in ``shardflow.plans``
read the tables of a folder and run one operator chain each.
"""

__version__ = "0.1.0"
