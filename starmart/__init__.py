"""starmart: a Spark-native retail star-schema loader.

Raw retail feeds (items, stores, holiday calendar, store transactions and item
unit sales) arrive as deliveries.  The library cleans and types them, stages
them, and upserts new or changed rows into three dimensions and two facts with
stable surrogate keys, audit columns, integrity checks and a process log.

Everything is expressed with the DataFrame API so that Catalyst plans the
scans, joins, aggregations and windows; nothing passes whole through the
driver.
"""

from starmart.session import Workspace

__all__ = ["Workspace"]
