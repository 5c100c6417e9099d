"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from fleetlens.session import run_dir, shared_dir

# A key group is numbered in this many parts, so that a hot group never meets in one task.
PARTS = 256

# Size of the membership bitmap: 2**17 words of 64 bits, one MB.
BITMAP_WORDS = 1 << 17


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def settle(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the cluster's shared checkpoint folder."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with a unique number of each row, ``_row``, stored so that every later read sees the same numbers."""
    path = run_dir(df.sparkSession, "numbered")
    df.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def join_rows(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null equal to null, keeping the left side's key columns."""
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    match = [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys]
    return left.join(renamed, match, how).drop(*[f"_right_{k}" for k in keys])


def number_within(df: DataFrame, keys: list[str], order: str, name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... without gaps within each group of ``keys``.

    A group is cut into parts by the hash of ``order``.  Part sizes are counted first, and each row
    is numbered within its part behind all earlier parts of its group.
    """
    parted = df.withColumn("_part", F.pmod(F.xxhash64(order), F.lit(PARTS)).cast("int"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parted.groupBy(*keys, "_part").agg(F.count("*").alias("_n"))
    starts = sizes.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    place = F.row_number().over(Window.partitionBy(*keys, "_part").orderBy(order))
    return (
        join_rows(parted, starts, [*keys, "_part"])
        .withColumn(name, F.col("_start") + place - 1)
        .drop("_part", "_start")
    )


def may_be_among(keys: DataFrame, key: str) -> Column:
    """A condition on column ``key``: true for every value of ``keys``, and for few others.

    One bit is set for the hash of each value, in a bitmap of fixed size.  It spares most other
    rows the shuffle of an exact join that follows.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(BITMAP_WORDS * 64))
    spark = keys.sparkSession
    filled = keys.select(slot.alias("s")).groupBy(F.shiftright("s", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(s % 64 as int))")).alias("bits")
    )
    words = spark.range(BITMAP_WORDS).withColumnRenamed("id", "word").join(filled, "word", "left")
    bitmap = words.agg(
        F.transform(F.sort_array(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0)).alias("bits")))), lambda x: x.bits).alias("b")
    )
    bits = settle(bitmap).scalar()
    word = F.element_at(bits, (F.shiftright(slot, 6) + 1).cast("int"))
    return F.getbit(word, (slot % 64).cast("int")) == 1


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """``rows``, as ``numbered`` returns them, less those whose number is in ``dropped``, and without the number.

    Most rows that stay are not shuffled.
    """
    suspect = may_be_among(dropped, "_row")
    return rows.where(~suspect).unionByName(rows.where(suspect).join(dropped.select("_row"), "_row", "left_anti")).drop("_row")
