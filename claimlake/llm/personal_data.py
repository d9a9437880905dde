"""Finding personal data: known formats, and identifiers in the contexts that such data keep.

Strings of a known format are the seeds. The words before them are patterns, and a pattern's
confidence is the share of its occurrences that precede a known entity. Confident patterns
make other number strings after them entities too, which in turn raises further patterns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.llm.expressions import let, match_spans, words
from claimlake.session import new_workspace

KINDS = ("email", "ip", "card", "phone", "context")
# Each pattern starts only where a run of its characters does, or where the last match ended,
# so that long runs cost no more than their length.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# A word with at least six characters and three digits, of letters, digits and separators.
NUMBERED = r"(?<![^\x20\x09-\x0D(\x22'])(?=[A-Za-z./-]*+[0-9][A-Za-z./-]*+[0-9][A-Za-z./-]*+[0-9])(?=[A-Za-z0-9./-]{6})[A-Za-z0-9](?:[./-]*+[A-Za-z0-9])++(?![^\x20\x09-\x0D),.;:!?\x22'])"


def find_personal_data(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    rounds: int = 3,
    confidence: float = 0.5,
    support: int = 3,
) -> DataFrame:
    """(id, spans) per row of docs: structs (start, kind, end) by start and then kind.

    Positions count code points, the end is exclusive, and kind is a place in KINDS. Known
    formats are e-mail and IP addresses, card numbers that pass the Luhn test and
    international phone numbers. `context` marks other number strings after a word that
    precedes an entity in at least `confidence` of all its occurrences and before `support`
    different entities or more. Pattern counts cover the whole corpus. NULL and empty texts
    have no spans; copies count as often as they occur; other columns are dropped.
    """
    spark = docs.sparkSession
    home = new_workspace(spark, "personal-data")
    text = F.coalesce(text_column, F.lit("")).alias("text")
    rows = docs.select(F.col(id_column).alias("id"), text)
    known = F.concat(*(_of_kind(kind, spans) for kind, spans in enumerate(_known_formats(F.col("text")))))
    rows = rows.select("id", "text", known.alias("known"), match_spans(F.col("text"), NUMBERED).alias("numbered"))
    start = lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), F.xxhash64(s["value"]).alias("value"),
        _word_before(F.col("text"), s["start"]).alias("before"),
    )
    apart = F.filter("numbered", lambda n: ~F.exists("known", lambda k: (k["start"] < n["end"]) & (n["start"] < k["end"])))
    found = F.concat(F.transform("known", start), F.transform(_of_kind(4, apart), start))
    rows.select(F.monotonically_increasing_id().alias("row"), "id", found.alias("found")).write.parquet(f"{home}/found")
    found = spark.read.parquet(f"{home}/found")

    entities = found.select("row", F.explode("found").alias("e")).select("row", "e.*")
    graph = entities.where("before != ''").groupBy("before", "value").agg(F.count("*").alias("n"), F.min("kind").alias("kind")).checkpoint()
    contexts = graph.select("before").distinct()
    said = docs.select(F.explode(words(F.col(text_column))).alias("before")).groupBy("before")
    totals = said.agg(F.count("*").alias("total")).join(contexts, "before", "left_semi").checkpoint()
    patterns = _confident_patterns(graph, totals, rounds, confidence, support)

    unseen = entities.where("kind = 4").join(patterns, "before", "left_semi")
    unseen = unseen.groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("unseen"))
    spans = F.transform(F.filter("found", lambda s: s["kind"] < 4), lambda s: F.struct(s["start"], s["kind"], s["end"]))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    return found.join(unseen, "row", "left").select(
        F.col("id").alias(id_column), F.sort_array(F.concat(spans, F.coalesce("unseen", none))).alias("spans")
    )


def _confident_patterns(graph: DataFrame, totals: DataFrame, rounds: int, confidence: float, support: int) -> DataFrame:
    """Patterns (before) whose entities, seeds and those found so far, make up enough of their occurrences."""
    entities = graph.where("kind < 4").select("value").distinct()
    for _ in range(rounds):
        counts = graph.join(entities, "value", "left_semi").groupBy("before").agg(F.sum("n").alias("n"), F.count("*").alias("different"))
        patterns = counts.join(totals, "before").where((F.col("n") >= confidence * F.col("total")) & (F.col("different") >= support))
        patterns = patterns.select("before").checkpoint()
        entities = entities.unionByName(graph.join(patterns, "before", "left_semi").select("value")).distinct().checkpoint()
    return patterns


def _of_kind(kind: int, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"), s["value"].alias("value")
    ))


def _word_before(text: Column, start: Column) -> Column:
    """The word before a position and any white space; empty at the text's start."""
    near = F.substring(text, F.greatest(start - 62, F.lit(0)) + 1, F.least(start, F.lit(62)))
    unquoted = lambda head: F.when(F.right(head, F.lit(1)).isin("(", '"', "'"), F.left(head, F.length(head) - 1)).otherwise(head)
    spaces = " \t\n\v\f\r"
    last = lambda head: F.substring_index(F.translate(F.rtrim(head, F.lit(spaces)), spaces, " " * len(spaces)), " ", -1)
    word = lambda head: F.when(F.right(head, F.lit(1)).isin(*spaces), last(head)).otherwise("")
    # The word or the white space may be longer than what is near; then the whole text before is looked at.
    far = let(let(F.substring(text, F.lit(1), start), unquoted), word)
    whole = near.rlike(r"[\x20\x09-\x0D][^\x20\x09-\x0D]+[\x20\x09-\x0D][(\x22']?$")
    return F.when(whole, F.regexp_extract(near, r"([^\x20\x09-\x0D]+)[\x20\x09-\x0D][(\x22']?$", 1)).otherwise(far)


def _known_formats(text: Column) -> list[Column]:
    digits = lambda s: F.regexp_replace(s["value"], "[^0-9]", "")
    part = lambda p: (F.length(p) <= 3) & (F.coalesce(p.try_cast("int"), F.lit(0)) <= 255)
    address = lambda s: F.forall(F.split(s["value"], r"\."), lambda p: part(F.ltrim(p, F.lit("0"))))
    return [
        match_spans(text, EMAIL),
        F.filter(match_spans(text, IP), address),
        F.filter(match_spans(text, CARD), lambda s: F.length(digits(s)).between(14, 19) & F.call_function("luhn_check", digits(s))),
        F.filter(match_spans(text, PHONE), lambda s: F.length(digits(s)).between(10, 15)),
    ]
