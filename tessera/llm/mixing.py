"""Mix sources to target shares of the words by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.text_columns import count_words

MAX_REPEATS = 3
BUCKETS = 256


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The words that each source shall give, from rows of (source, size).

    Sources in order of their names, null last, take the weights in turn,
    again and again. They share the sum of all sizes by weight; none gives
    more than ``max_repeats`` times its size, and what that leaves over is
    shared among the others by weight. With the sources in the order in which
    they meet their limit, the common share per weight is the largest of what
    remains, at each source, for it and those after it.

    The windows here run over one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    sources = sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(max_repeats))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    everywhere = Window.partitionBy()
    sources = sources.withColumn("share", (F.sum("source_size").over(everywhere) - before) / after)
    target = F.least("most", F.col("weight") * F.max("share").over(everywhere))
    return sources.select("source", "source_size", target.alias("target"))


def count_copies(
    documents: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
    into: str = "mix",
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    size_column: str | None = None,
) -> DataFrame:
    """Add how often the mix takes each document.

    Every document of a source is expected equally often: the source's target
    over its size. These expectations are summed up along the documents from
    one random offset per source, and a document is taken once for every whole
    number that its own step passes. That is at most ``max_repeats`` times.
    Documents lie in order of size (in bands of about 9%), so that the words
    taken come close to the target, and then by a hash of the id. Documents of
    one band and hash are numbered by themselves and the counts of earlier ones
    added, so no source needs one task.

    Returns all columns and rows with the struct column ``into`` (replacing one
    of that name): ``size`` in words, ``source_size``, ``target`` and
    ``copies``. The draw depends only on ids, sizes, sources and ``seed``; of
    rows that are equal in these, any may be the one that is taken. Null and
    empty texts have size 0. A source without words isn't taken. Null is a
    source of its own. The documents are read three times; ``size_column``
    names a column that holds the sizes (whole numbers, never null), so that
    no text is read or split into words for them.
    """
    size = F.col(size_column).cast("long") if size_column else count_words(F.col(text_column))
    source = F.col(source_column)
    rows = documents.withColumn(
        into,
        F.struct(
            F.when(source.isNull(), F.lit("")).otherwise(F.concat(F.lit("="), source.cast("string"))).alias("key"),
            source.alias("source"),
            size.alias("size"),
        ),
    )
    here = F.col(into)
    rows = rows.withColumn(
        into,
        F.struct(
            here["key"].alias("key"),
            here["source"].alias("source"),
            here["size"].alias("size"),
            F.floor(F.log2(here["size"] + F.lit(1)) * 8).cast("int").alias("band"),
            F.pmod(F.xxhash64(F.col(id_column), here["size"], F.lit(seed)), F.lit(BUCKETS)).cast("int").alias("bucket"),
        ),
    )
    groups = rows.groupBy(here["key"].alias("key"), here["source"].alias("source"), here["band"].alias("band"), here["bucket"].alias("bucket")).agg(
        F.count("*").alias("count"), F.sum(here["size"]).alias("size")
    )
    targets = source_targets(groups, weights, max_repeats).select(
        F.when(F.col("source").isNull(), F.lit("")).otherwise(F.concat(F.lit("="), F.col("source").cast("string"))).alias("target_key"), "source_size", "target"
    )
    earlier = Window.partitionBy("key").orderBy("band", "bucket").rowsBetween(Window.unboundedPreceding, -1)
    places = (
        groups.withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
        .join(targets, F.col("key") == F.col("target_key"))
        .select(F.struct("key", "band", "bucket", "before", "source_size", "target").alias("__place"))
    )
    place = F.col("__place")
    joined = rows.join(places, (here["key"] == place["key"]) & (here["band"] == place["band"]) & (here["bucket"] == place["bucket"]))
    within = Window.partitionBy(here["key"], here["band"], here["bucket"]).orderBy(here["size"], F.col(id_column))
    rate = F.when(place["source_size"] > 0, place["target"] / place["source_size"]).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64(here["key"], F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    number = place["before"] + F.row_number().over(within)
    copies = F.floor(number * rate + offset) - F.floor((number - 1) * rate + offset)
    return joined.withColumn(
        into,
        F.struct(here["size"].alias("size"), place["source_size"].alias("source_size"), place["target"].alias("target"), copies.cast("long").alias("copies")),
    ).drop("__place")


def mix_documents(documents: DataFrame, **options) -> DataFrame:
    """The documents that the mix takes, each as often as it takes it; options as for :func:`count_copies`."""
    into = options.setdefault("into", "__mix")
    taken = count_copies(documents, **options).filter(F.col(into)["copies"] > 0)
    return taken.withColumn(into, F.explode(F.sequence(F.lit(1), F.col(into)["copies"]))).select(*documents.columns)
