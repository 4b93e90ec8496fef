"""Personal data in whole texts: fixed formats, and what their contexts reveal.

Emails, IP addresses, card and phone numbers of a fixed format are the seeds. The
words before them are lexical patterns. Patterns and the values that they introduce
form a graph, which Spark scores in rounds: a pattern is trusted by the share of its
distinct values that are identifiers, a value by the patterns that introduce it.
Number-like values after a trusted pattern are identifiers that no format caught.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primeledger.llm.texts import sliced
from primeledger.sources.writers import keep

KINDS = ("email", "ip", "card", "phone")
#: A pattern needs this many distinct values, and this share of identifiers among them.
MIN_VALUES, MIN_TRUST = 5, 0.8
ROUNDS = 3

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_CHAIN = re.compile(r"[0-9]+(?:\.[0-9]+)+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile(r"[0-9][0-9A-Za-z/._-]{4,}[0-9A-Za-z]")
_WORDS = re.compile(r"[^\W\d_]+")


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def formatted(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the fixed formats, by kind and then start; each scan is linear in the text."""
    out = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            out.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    for m in _CHAIN.finditer(text):
        parts, start = m[0].split("."), m.start()
        for i in range(0, len(parts) - 3, 4):
            length = len(".".join(parts[i:i + 4]))
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts[i:i + 4]):
                out.append(("ip", start, start + length))
            start += length + 1
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            out.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= sum(c in "0123456789" for c in m[0]) <= 15:
            out.append(("phone", *m.span()))
    return out


def context(text: str, start: int) -> str:
    """The two words before a place, lower case, with the signs between them and the place."""
    before = text[max(0, start - 60):start]
    words = list(_WORDS.finditer(before))[-2:]
    return " ".join(before[words[0].start():].lower().split()) if len(words) == 2 else ""


def mentions(docs: DataFrame) -> DataFrame:
    """doc_id, a digest of the text, its formatted spans, and all values with their contexts."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    value = pa.struct([*span, ("value", pa.string()), ("context", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            spans, values = [], []
            for text in batch["text"].to_pylist():
                text = text or ""
                found = formatted(text)
                covered = sorted(s[1:] for s in found)
                loose = [(None, *m.span()) for m in _NUMBER.finditer(text)]
                starts, reach = [a for a, _ in covered], list(accumulate((b for _, b in covered), max, initial=0))
                loose = [x for x in loose if reach[bisect_left(starts, x[2])] <= x[1]]
                spans.append([dict(zip(span.names, s)) for s in found])
                values.append([dict(zip(value.names, (*s, text[s[1]:s[2]], context(text, s[1])))) for s in found + loose])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["digest"], pa.array(spans, pa.list_(span)),
                                              pa.array(values, pa.list_(value))],
                                             names=["doc_id", "digest", "base", "found"])

    item = "kind string, start long, end long"
    return docs.select("doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("digest"), "text").mapInArrow(
        run, f"doc_id long, digest string, base array<struct<{item}>>, "
             f"found array<struct<{item}, value string, context string>>")


def trusted_contexts(values: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(context, kind) pairs whose values are identifiers of that kind, from (context, value, kind) edges."""
    edges = keep(values.where("context != ''").groupBy("context", "value").agg(F.max("kind").alias("seed")))
    counts = edges.groupBy("context").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_VALUES)
    scores = edges.where("seed is not null").select("value", F.col("seed").alias("kind"), F.lit(1.0).alias("score")).distinct()
    for _ in range(rounds):
        trust = keep(edges.join(scores, "value").groupBy("context", "kind").agg(F.sum("score").alias("sum"))
                     .join(counts, "context").select("context", "kind", (F.col("sum") / F.col("n")).alias("trust")))
        # a value that no format caught is doubted by each of its patterns independently
        doubt = F.exp(F.sum(F.log(F.greatest(1 - F.col("trust"), F.lit(1e-9)))))
        scores = (edges.join(trust, "context").groupBy("value", "kind")
                  .agg(F.max((F.col("seed") == F.col("kind")).cast("double")).alias("known"), (1 - doubt).alias("learned"))
                  .select("value", "kind", F.greatest(F.coalesce("known", F.lit(0.0)), "learned").alias("score")))
    return (trust.where(F.col("trust") >= MIN_TRUST).groupBy("context")
            .agg(F.max(F.struct("trust", "kind"))["kind"].alias("kind")))


def find_identifiers(docs: DataFrame) -> DataFrame:
    """Each document's id, a digest of its text, its formatted spans ``base``, and all ``spans``.

    Spans are (kind, start, end) in code points, end exclusive, sorted by kind as in
    KINDS and then start. One row per input row; null and empty texts have none.
    """
    read = keep(mentions(docs))
    values = read.select("digest", F.explode("found").alias("v")).select("digest", "v.*")
    learned = (values.where("kind is null").drop("kind").join(trusted_contexts(values), "context").distinct()
               .groupBy("digest").agg(F.collect_list(F.struct("kind", "start", "end")).alias("learned")))
    order = F.array(*map(F.lit, KINDS))
    merged = F.array_sort(F.transform(F.concat("base", F.coalesce("learned", F.expr("array()"))), lambda s: F.struct(
        F.array_position(order, s["kind"]).alias("rank"), s["start"].alias("start"), s["end"].alias("end"),
        s["kind"].alias("kind"))))
    return read.join(learned, "digest", "left").select("doc_id", "digest", "base", F.transform(
        merged, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """The documents with every identifier in ``text`` replaced by its kind in square brackets; all columns stay."""
    spans = find_identifiers(docs).where(F.size("spans") > 0).select("digest", "spans").dropDuplicates(["digest"])
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.md5("text").alias("digest"))
    joined = own.join(spans, "digest", "left")
    text = joined["row"]["text"]
    # pieces between the spans, from left to right; spans of two kinds may overlap
    ordered = F.sort_array(F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    cleaned = F.aggregate(ordered, start, lambda acc, s: F.when(s["start"] < acc["at"], F.struct(
        F.greatest(acc["at"], s["end"]).alias("at"), acc["out"].alias("out"))).otherwise(F.struct(
            s["end"].alias("at"), F.concat(
                acc["out"], F.substring(text, (acc["at"] + 1).cast("int"), (s["start"] - acc["at"]).cast("int")),
                F.lit("["), s["kind"], F.lit("]")).alias("out"))),
        lambda acc: F.concat(acc["out"], F.substring(text, (acc["at"] + 1).cast("int"), F.length(text))))
    new = joined.select("row", F.when(F.col("spans").isNull(), text).otherwise(cleaned).alias("new"))
    return new.select(*[F.col("new").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
