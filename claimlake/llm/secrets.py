"""Finding credentials in texts: known formats, and random strings by token efficiency.

A tokenizer spends few tokens on the strings it was built from, words and code, and many on
random ones. A long string with few characters per token is therefore likely a key, unless
it is a digest or an identifier of a known form.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.llm.tokens import encoding

KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<start:int,kind:int,end:int>>"

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
LONG = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Parts of a string that are no secrets: hexadecimal digests (MD5, SHA-1, SHA-2), UUIDs, and numbers.
KNOWN = re.compile(
    r"""(?<![A-Za-z0-9])(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}
    |[0-9a-f]{128}|[0-9a-f]{96}|[0-9a-f]{64}|[0-9a-f]{56}|[0-9a-f]{40}|[0-9a-f]{32}|[0-9]+)(?![A-Za-z0-9])""",
    re.IGNORECASE | re.VERBOSE,
)
LEAST = 20  # characters of a random string, besides known parts
FEW = 8  # different characters: with fewer, as in a DNA sequence, a string is no key


def find_secrets(
    docs: DataFrame, ranks_file: str, text_column: str = "text", chars_per_token: float = 2.0, name: str = "secrets"
) -> DataFrame:
    """docs with a column of spans (start, kind, end), by start and then kind.

    Positions count code points, the end is exclusive, and kind is a place in KINDS: an
    assignment to a name like `token`, an access key id, a hexadecimal string, and a random
    string with fewer than chars_per_token characters per token of the vocabulary in
    ranks_file. NULL and empty texts have no spans. Every other column and row of docs stays
    as it is; `name` replaces a column of that name.
    """
    ranks = Path(ranks_file).read_bytes()
    fields = [field for field in docs.schema.fields if field.name != name]
    rest = docs.select(F.struct(*(docs[f.name] for f in fields)).alias("row"), docs[text_column].alias("text"))
    schema = f"row {rest.schema['row'].dataType.simpleString()}, found {SPANS}"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = lambda text: len(encoding(ranks).encode_ordinary(text))
        kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = pa.array((spans(text.as_py() or "", count, chars_per_token) for text in batch["text"]), kind)
            yield pa.record_batch([batch["row"], found], ["row", "found"])

    return rest.mapInArrow(scan, schema).select(*(F.col("row")[f.name].alias(f.name) for f in fields), F.col("found").alias(name))


def spans(text: str, count_tokens: Callable[[str], int], chars_per_token: float) -> list[dict]:
    """The secrets of one text; see find_secrets."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    for m in LONG.finditer(text):
        at, string = m.start(), m[0]
        found += [(at + x.start(), 1, at + x.end()) for x in ACCESS.finditer(string) if len(x[0]) >= 20]
        found += [(at + x.start(), 2, at + x.end()) for x in HEX.finditer(string)]
        if is_random(string, count_tokens, chars_per_token):
            found.append((at, 3, m.end()))
    return [{"start": start, "kind": kind, "end": end} for start, kind, end in sorted(found)]


def is_random(string: str, count_tokens: Callable[[str], int], chars_per_token: float) -> bool:
    """Whether a string without spaces takes too many tokens for ordinary text.

    Digests, identifiers and numbers between separators don't count, nor do separators, so that
    a path or a name before a digest is judged by its words. Characters in alphabetical order
    count as one."""
    rest = "".join(b for a, b in zip(" " + string, string) if ord(b) - ord(a) != 1) if _in_order(string) else string
    parts = [part for part in re.split(r"[+/_=-]+", KNOWN.sub("", rest)) if part]
    size = sum(map(len, parts))
    return size >= LEAST and len(set("".join(parts))) >= FEW and size < chars_per_token * sum(map(count_tokens, parts))


def _in_order(string: str) -> bool:
    """Whether half of a string's characters or more follow the one before in the alphabet."""
    return 2 * sum(ord(b) - ord(a) == 1 for a, b in zip(string, string[1:])) >= len(string)


def redact_secrets(docs: DataFrame, ranks_file: str, text_column: str = "text", mask: str = "[secret]") -> DataFrame:
    """docs with every secret in its text replaced by mask; overlapping secrets become one mask.

    Rows without a secret, NULL texts and all other columns stay as they are.
    """
    found = find_secrets(docs, ranks_file, text_column, name="_secrets")
    text = F.col(text_column)

    def step(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["end"]
        between = F.substring(text, state["end"] + 1, span["start"] - state["end"])
        done = F.when(fresh, F.concat(state["done"], between, F.lit(mask))).otherwise(state["done"])
        return F.struct(done.alias("done"), F.greatest(state["end"], span["end"]).alias("end"))

    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("end"))
    masked = F.aggregate("_secrets", start, step, lambda s: F.concat(s["done"], F.substring(text, s["end"] + 1, F.length(text))))
    return found.withColumn(text_column, F.when(F.size("_secrets") > 0, masked).otherwise(text)).select(docs.columns)
