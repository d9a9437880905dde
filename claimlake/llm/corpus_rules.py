"""Quality rules for whole texts: fixed counts, and likeness to trusted text.

Likeness is the log-likelihood ratio of a text's words and pairs of adjacent words under two
multinomial models over hash buckets, one counted from trusted texts and one from the raw corpus,
per word or pair. The same text gets the same verdict wherever it stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.llm.expressions import WORD, let, lookup_table, words

BITS = 16
WINDOW = 8


def judge_texts(
    docs: DataFrame,
    trusted: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    most_trusted: int = 20_000,
    threshold: float = -0.25,
) -> DataFrame:
    """(id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, likeness, kept) per row.

    A text fails the fixed rules with fewer than 20 words, or with over 30% of its words in
    8-word windows that occur twice or more in it. Others are kept when their likeness per
    word or pair is at least threshold. trusted names trusted documents by id; most_trusted
    bounds how many of them are counted, chosen by a hash of the id, while the raw model
    covers every text. NULL and empty texts have no words and fail. Copies are judged alike,
    other columns are dropped, and with no trusted text at all only the fixed rules decide.
    """
    sample = trusted.select(id_column).where(F.col(id_column).isNotNull()).distinct()
    sample = sample.orderBy(F.xxhash64(id_column), id_column).limit(most_trusted).withColumn("_trusted", F.lit(1))
    ratios = log_ratios(docs.join(F.broadcast(sample), id_column, "left").select("_trusted", text_column), text_column)
    text = F.coalesce(text_column, F.lit(""))
    found = docs.select(F.col(id_column), text.alias("text"), words(text).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    found = found.select(
        id_column,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        let(
            F.transform("words", lambda word: F.xxhash64(word)),
            lambda hashes: F.struct(repeated_words(hashes).alias("repeated"), _likeness(hashes, ratios).alias("likeness")),
        ).alias("by_hash"),
    )
    repeated = F.col("by_hash.repeated")
    failed = (F.col("n_words") < 20) | (100 * repeated > 30 * F.col("n_words"))
    return found.select(
        id_column, "n_words", "word_chars", "n_symbols", "n_dup_lines", repeated.alias("n_repeat_words"),
        failed.alias("base_failed"), F.col("by_hash.likeness").alias("likeness"),
        (~failed & F.coalesce(F.col("by_hash.likeness") >= threshold, F.lit(True))).alias("kept"),
    )


def _joined(hashes: Column, distance: int) -> Column:
    """A hash of each element with the one `distance` places on."""
    return let(hashes, lambda x: F.zip_with(
        F.slice(x, 1, F.greatest(F.size(x) - distance, F.lit(0))),
        F.slice(x, distance + 1, F.greatest(F.size(x), F.lit(0))),
        lambda a, b: F.xxhash64(a, b),
    ))


def repeated_words(hashes: Column) -> Column:
    """How many words lie in a window of 8 words that the text holds twice or more, the first one included.

    The windows are hashed pairs of pairs of pairs of words.
    """
    windows = _joined(_joined(_joined(hashes, 1), 2), 4)

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        again = let(placed, lambda p: F.filter(
            F.transform(p, lambda x, k: F.when(
                (x["w"] == F.get(p, k - 1)["w"]) | (x["w"] == F.get(p, k + 1)["w"]), x["i"]
            )), lambda i: i.isNotNull(),
        ))
        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
        return F.aggregate(
            F.sort_array(again), start,
            lambda s, i: F.struct((s["n"] + i + WINDOW - F.greatest(i, s["end"])).alias("n"), (i + WINDOW).alias("end")),
            lambda s: s["n"],
        )

    none = F.lit(0).cast("long")
    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), none).otherwise(covered(w)))


def log_ratios(docs: DataFrame, text_column: str) -> Column:
    """The log ratio of each bucket's share in trusted texts (_trusted = 1) to its share in all texts."""
    hashes = F.transform(words(F.col(text_column)), lambda word: F.xxhash64(word))
    places = docs.select("_trusted", F.explode(let(hashes, _grams)).alias("gram")).select("_trusted", _place(F.col("gram")).alias("place"))
    counts = places.groupBy("place").agg(F.count("*").alias("raw"), F.count("_trusted").alias("target")).checkpoint()
    total = counts.agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).first()
    if not total["target"]:
        return F.lit(None).cast("array<double>")
    raw, target = ((F.col(name) + 0.5) / (total[name] + 0.5 * (1 << BITS)) for name in ("raw", "target"))
    return lookup_table(counts.select("place", F.log(target / raw).alias("value")), BITS)


def _place(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 64 - BITS).cast("int")


def _grams(hashes: Column) -> Column:
    """The hashes of a text's words, and of its pairs of adjacent words."""
    return F.concat(hashes, _joined(hashes, 1))


def _likeness(hashes: Column, ratios: Column) -> Column:
    total = lambda table: F.aggregate(_grams(hashes), F.lit(0.0), lambda total, gram: total + F.get(table, _place(gram)))
    return F.when(F.size(hashes) > 0, let(ratios, total) / (2 * F.size(hashes) - 1))
