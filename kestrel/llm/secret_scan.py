"""Secrets in texts, found by regular expressions behind a trigram index.

Each rule's pattern is turned into a query over trigrams that every match must contain. An inverted
index of those trigrams gives the documents that can match; only they are searched with the rule.
Rules without such trigrams search every document. All of it runs as DataFrame expressions.
"""

from __future__ import annotations

import re
from re import _constants as op
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table


class SecretRule(NamedTuple):
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


#: A minimum written into a pattern is the same as a later check where matches are whole runs.
BASE_RULES = (
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               2, 6),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
RULES = (*BASE_RULES,
         SecretRule("code_host", "gh[pousr]_[A-Za-z0-9]{36,}"),
         SecretRule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"))
_GAP = "\0"
_MOST_VARIANTS = 64


def _variants(nodes) -> list[str]:
    """Strings with gaps that cover every match of a parsed pattern, in lower case."""
    found = [""]
    for kind, value in nodes:
        if kind is op.LITERAL:
            own = [chr(value).lower()]
        elif kind is op.SUBPATTERN:
            own = _variants(value[3])
        elif kind is op.BRANCH:
            own = [v for branch in value[1] for v in _variants(branch)]
        elif kind is op.IN and len(value) <= 5 and all(k is op.LITERAL for k, _ in value):
            own = [chr(v).lower() for _, v in value]
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[1] == 1:
            own = _variants(value[2]) + [""] * (value[0] == 0)
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0]:
            own = [v + _GAP for v in _variants(value[2])]
        else:
            own = [_GAP]
        found = list(dict.fromkeys(a + b for a in found for b in own)) if len(found) * len(own) <= _MOST_VARIANTS \
            else [a + _GAP for a in found]
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of trigrams (lower case) of which every match contains one set whole; empty if there is no such demand."""
    sets = {frozenset(part[i:i + 3] for part in variant.split(_GAP) for i in range(len(part) - 2))
            for variant in _variants(_parser.parse(pattern))}
    return [] if frozenset() in sets else sorted((s for s in sets if not any(t < s for t in sets)), key=sorted)


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The postings (trigram, doc_id) of the given trigrams in the lower-case texts."""
    lowered = docs.select("doc_id", F.lower("text").alias("_lowered"))
    present = F.array_compact(F.array(*[F.when(F.contains("_lowered", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lowered.select("doc_id", F.explode(present).alias("trigram"))


def candidates(postings: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """doc_id and the kinds whose trigram query its postings satisfy."""
    terms = [(kind, number, gram, 1 << bit, (1 << len(grams)) - 1)
             for kind, query in queries.items() for number, grams in enumerate(query)
             for bit, gram in enumerate(sorted(grams))]
    table = postings.sparkSession.createDataFrame(
        terms, "kind string, number int, trigram string, bit long, whole long")
    return (postings.join(F.broadcast(table), "trigram")  # one row per trigram of the rules
            .groupBy("doc_id", "kind", "number", "whole").agg(F.bit_or("bit").alias("_seen")).where("_seen = whole")
            .groupBy("doc_id").agg(F.collect_set("kind").alias("_kinds")))


def _spans(text: Column, rule: SecretRule, order: int) -> Column:
    """The rule's matches in a text as structs of start, order, kind and end (in characters)."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    values = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    between = F.split(text, rule.pattern)  # what stands before each match, and after the last
    steps = F.arrays_zip(F.transform(between, F.length).alias("gap"), F.transform(matches, F.length).alias("length"),
                         F.transform(values, F.length).alias("value"))
    span = "struct<start:int,order:int,kind:string,end:int>"
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def step(done: Column, one: Column) -> Column:
        start = done["at"] + one["gap"]
        end = start + F.coalesce(one["length"], F.lit(0))
        found = F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(one["value"] >= rule.min_length, F.concat(done["spans"], F.array(found)))
                        .otherwise(done["spans"]).alias("spans"))

    spans = F.aggregate(steps, empty, step, lambda done: done["spans"])
    return F.when(F.regexp_like(text, pattern), spans).otherwise(F.array().cast(f"array<{span}>"))


def scan_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """doc_id and ``secrets``: all matches in the whole text, sorted by start, then by the rules' order.

    Matches of one rule don't overlap and are taken from the left; those that are too short are
    dropped afterwards. A null or empty text has none. Repeated rows are searched again; rows that
    share a doc_id may cause each other to be searched, which changes no result. Other columns are
    left out.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    trigrams = sorted({gram for query in queries.values() for grams in query for gram in grams})
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = candidates(trigram_index(texts, trigrams), queries).select(F.col("doc_id").alias("_id"), "_kinds")
    joined = texts.join(found, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    parts = [_spans(F.col("text"), rule, i) if not queries[rule.kind] else
             F.when(F.array_contains("_kinds", rule.kind), _spans(F.col("text"), rule, i))
             for i, rule in enumerate(rules)]
    return joined.select("doc_id", F.array_sort(F.flatten(F.array_compact(F.array(*parts)))).alias("secrets"))


def _written(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of the secrets in all documents."""
    found = scan_secrets(read_table(spark, sf_dir, "documents"))
    base = F.filter("secrets", lambda s: s["order"] < len(BASE_RULES))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, rule.kind))).cast("long").alias(f"n_{rule.kind}") for rule in BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(_written(base), 256).alias("base_sha256"),
                        _written(F.col("secrets")).alias("spans"))
