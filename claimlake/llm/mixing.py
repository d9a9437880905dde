"""Mixing sources to target weights, by thresholds on a hash of each document.

Every document has a fixed hash. A source takes all its documents a whole number of times
and once more those whose hash lies below a threshold. The threshold comes from word counts
per source and hash bucket: the bucket in which the budget runs out is cut into finer
buckets, again and again, and nothing is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 12
LEVELS = 4
HASH_BITS = BUCKET_BITS * LEVELS


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most_repeats: float = 2.0,
) -> DataFrame:
    """(id, source, size, source_size, target, repeats) per row of docs.

    size counts the words of a text, 0 for NULL. Sources in code-point order, NULL last, get
    the weights in turn and share `share` times all words by them; a target stops at
    most_repeats times its source, and the excess goes to the others by weight. repeats says
    how often the mix takes the row, so that each source's words come near its target: off
    by less than the words of the documents that share one value of 48 hash bits. The result
    depends on ids and texts only, not on order or partitions. Copies of a row are taken
    alike, an empty table gives an empty result, and other columns play no part.
    """
    sized, cuts = _sized_and_cut(docs, id_column, text_column, source_column, weights, share, most_repeats)
    mixed = sized.join(cuts, sized["source"].eqNullSafe(cuts["of"]), "left")
    return mixed.select(
        F.col("id").alias(id_column), F.col("source").alias(source_column), "size", "source_size", "target", _repeats(F.col("place")).alias("repeats")
    )


def repeated(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most_repeats: float = 2.0,
) -> DataFrame:
    """docs with each row as often as mix_sources takes it, whatever its id: NULL and repeated ids too.

    The thresholds, one row per source, go to the rows, so no row is looked up by its id.
    """
    _, cuts = _sized_and_cut(docs, id_column, text_column, source_column, weights, share, most_repeats)
    turns = F.sequence(F.lit(1), _repeats(_place(id_column, text_column)).cast("int"))
    mixed = docs.join(F.broadcast(cuts.select("of", "whole", "cut")), docs[source_column].eqNullSafe(F.col("of")))
    taken = mixed.where(_repeats(_place(id_column, text_column)) > 0)
    return taken.select(*(docs[c] for c in docs.columns), F.explode(turns).alias("_turn")).drop("_turn")


def _place(id_column: str, text_column: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(id_column, text_column), 64 - HASH_BITS)


def _repeats(place: Column) -> Column:
    return F.col("whole") + (place < F.col("cut")).cast("long")


def _sized_and_cut(
    docs: DataFrame, id_column: str, text_column: str, source_column: str, weights: tuple[float, ...], share: float, most_repeats: float
) -> tuple[DataFrame, DataFrame]:
    """(id, source, size, place) per row of docs, and the thresholds of each source."""
    words = F.coalesce(F.regexp_count(text_column, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = docs.select(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"), words.alias("size"), _place(id_column, text_column).alias("place")
    ).checkpoint()
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most_repeats)
    return sized, _thresholds(sized, targets.checkpoint())


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most_repeats: float) -> DataFrame:
    """Targets for (source, source_size), one row per source.

    Sources whose cap is smallest for their weight reach it first. So there is one level at
    which each source gets its weight times the level or its cap. It is what is left by
    weight when the sources that reach their caps are set aside; setting aside one more
    would only lower it, hence the maximum.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    in_order = Window.orderBy("reach", F.col("source").asc_nulls_last())
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    overall = Window.partitionBy()
    return (
        sizes.withColumn("weight", F.array(*(F.lit(float(w)) for w in weights))[(turn % len(weights)).cast("int")])
        .withColumn("cap", most_repeats * F.col("source_size"))
        .withColumn("reach", F.col("cap") / F.col("weight"))
        .withColumn("left", share * F.sum("source_size").over(overall) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(overall) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", F.max(F.when(F.col("reach") >= F.col("left") / F.col("open"), F.col("left") / F.col("open"))).over(overall))
        .select("source", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target"))
    )


def _thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """(of, source_size, target, whole, cut) per source: take each document `whole` times, and once more below `cut`."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    cuts = targets.select(F.col("source").alias("of"), "source_size", "target", whole.alias("whole"), F.lit(0).cast("long").alias("cut"))
    cuts = cuts.withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size"))
    inside = sized
    for level in range(1, LEVELS + 1):
        rest = HASH_BITS - level * BUCKET_BITS
        bucket = F.shiftright("place", rest)
        counts = inside.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        counts = counts.withColumn("upto", upto).join(cuts.select("of", "budget"), F.col("source").eqNullSafe(F.col("of")))
        edge = counts.where("upto > budget").groupBy("of").agg(
            F.min("bucket").alias("bucket"), F.min_by(F.col("upto") - F.col("words"), "bucket").alias("spent")
        )
        edge = edge.select(F.col("of").alias("edge_of"), F.shiftleft("bucket", rest).alias("edge"), "spent")
        cuts = cuts.join(edge, F.col("of").eqNullSafe(F.col("edge_of")), "left").select(
            "of", "source_size", "target", "whole",
            F.coalesce("edge", "cut").alias("cut"),
            (F.col("budget") - F.coalesce("spent", F.lit(0))).alias("budget"),
        ).checkpoint()
        bounds = cuts.select("of", F.col("cut").alias("low"))
        inside = sized.join(bounds, F.col("source").eqNullSafe(F.col("of"))).where(
            F.shiftright("place", rest) == F.shiftright("low", rest)
        ).select(sized.columns)
    # The last bucket is a single hash value: it goes in when that brings the source nearer its target.
    last = inside.groupBy("source").agg(F.sum("size").alias("words")).select(F.col("source").alias("last_of"), "words")
    nearer = F.coalesce(2 * F.col("budget") >= F.col("words"), F.lit(False))
    return cuts.join(last, F.col("of").eqNullSafe(F.col("last_of")), "left").select(
        "of", "source_size", "target", "whole", (F.col("cut") + nearer.cast("long")).alias("cut")
    )
