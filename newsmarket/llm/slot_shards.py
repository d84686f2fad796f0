"""Shards of near equal size through a fixed number of virtual slots and a stored slot map."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096


def record_slot(*columns: str, slots: int = SLOTS) -> Column:
    """The virtual slot of a row, by a hash of ``columns``."""
    return F.pmod(F.xxhash64(*columns), F.lit(slots)).cast("int")


def slot_sizes(rows: DataFrame) -> DataFrame:
    """Bytes and rows of each ``virtual_slot``, from its rows' ``size``."""
    return rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))


def plan_slot_map(sizes: DataFrame, shards: int, previous: DataFrame | None = None, spare: float = 0.01) -> DataFrame:
    """Give each slot a shard so that the shards hold near equal bytes.

    Returns ``version``, ``virtual_slot``, ``shard``.  With a ``previous`` map
    the new one is an edit of it: a shard keeps its slots, largest first, while
    they fit its fair share and ``spare`` on top, and only the others move.  A
    slot of the previous map that has no rows now stays in the map.
    The largest free slot always goes to the shard with the fewest bytes.
    Slots are a fixed, small number, so one row can hold the whole plan.
    """
    total = Window.partitionBy()
    if previous is None:
        known, version = sizes.withColumn("old", F.lit(None).cast("int")), F.lit(1)
    else:
        known = (sizes.join(previous.select("virtual_slot", F.col("shard").alias("old")), "virtual_slot", "full")
                 .na.fill(0, ["bytes", "rows"]))
        version = F.lit((previous.agg(F.max("version")).first()[0] or 0) + 1)
    held = Window.partitionBy("old").orderBy(F.desc("bytes"), "virtual_slot")
    fair = F.sum("bytes").over(total) / shards * (1 + spare)
    known = (known.withColumn("fair", fair).withColumn("filled", F.sum("bytes").over(held))
             .withColumn("stays", F.col("old").isNotNull() & (F.col("old") < shards) & (F.col("filled") <= F.col("fair"))))
    slots = known.groupBy().agg(
        F.sort_array(F.collect_list(F.struct("bytes", "virtual_slot", "old", "stays")), asc=False).alias("slots"))
    start = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda shard: F.aggregate(
        F.filter("slots", lambda s: s.stays & (s.old == shard)), F.lit(0).cast("long"), lambda a, s: a + s.bytes))
    first = F.struct(start.alias("loads"), F.array().cast("array<struct<virtual_slot:int,shard:int>>").alias("map"))

    def place(state: Column, slot: Column) -> Column:
        best = (F.array_position(state.loads, F.array_min(state.loads)) - 1).cast("int")
        return F.struct(
            F.transform(state.loads, lambda load, i: F.when(i == best, load + slot.bytes).otherwise(load)).alias("loads"),
            F.concat(state.map, F.array(F.struct(slot.virtual_slot.alias("virtual_slot"), best.alias("shard")))).alias("map"))

    moved = slots.select(F.inline(F.aggregate(F.filter("slots", lambda s: ~s.stays), first, place).map))
    stayed = known.where("stays").select("virtual_slot", F.col("old").alias("shard"))
    return moved.union(stayed).select(version.alias("version"), "virtual_slot", "shard")


def save_slot_map(slot_map: DataFrame, path: str) -> None:
    """Add a version of the map to the table at ``path``; earlier versions stay readable.

    A version is one small file, so that it appears whole or not at all.
    """
    slot_map.coalesce(1).write.partitionBy("version").mode("append").parquet(path)


def load_slot_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """One version of the stored map, by default the newest."""
    maps = spark.read.schema("virtual_slot int, shard int, version int").parquet(path)
    newest = maps.agg(F.max("version")).first()[0] if version is None else version
    return maps.where(F.col("version") == newest)


def rebalance(spark: SparkSession, sizes: DataFrame, shards: int, path: str) -> DataFrame:
    """Edit the newest map stored at ``path``, or start one there, and return the version that was saved."""
    try:
        previous = load_slot_map(spark, path)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        previous = None
    save_slot_map(plan_slot_map(sizes, shards, previous), path)
    return load_slot_map(spark, path)


def place_in_shards(rows: DataFrame, slot_map: DataFrame, sizes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``shard`` and ``place``, the row's number in its shard from 0 without gaps.

    ``rows`` have a ``virtual_slot``.  Rows are numbered inside their slot and
    slots follow each other in their shard, so no task sees a whole shard.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (slot_map.join(sizes, "virtual_slot")
               .select("virtual_slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_before")))
    inside = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order))
    return (rows.withColumn("_inside", inside).join(F.broadcast(offsets), "virtual_slot")
            .withColumn("place", F.col("_before") + F.col("_inside") - 1).drop("_before", "_inside"))


def shard_documents(documents: DataFrame, shards: int, map_path: str) -> DataFrame:
    """Spread documents over ``shards`` of near equal bytes, by the slot map stored at ``map_path``.

    The first call stores a map there.  Later calls, with a table that has
    grown or another number of shards, edit the newest version and store the
    result as the next, so that most documents stay where they are.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and 8 for the id),
    ``text_crc32``, ``virtual_slot``, ``shard`` and ``place``.  A null text
    counts as empty.  Rows are hashed by id and text, so copies of one text
    under many ids, and many texts under one id or none, still spread.  An
    empty table gives an empty table.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                            F.crc32(text.cast("binary")).alias("text_crc32"),
                            record_slot("doc_id", "text").alias("virtual_slot"))
    sizes = slot_sizes(rows)
    slot_map = rebalance(documents.sparkSession, sizes, shards, map_path)
    return place_in_shards(rows, slot_map, sizes, ["doc_id", "text_crc32"])
