"""Find credentials in documents with regular expressions behind a trigram index.

From each rule's expression follow the trigrams that every match must contain. An inverted index
lists, for each of those trigrams, the documents that hold it; crossing the lists leaves the few
documents in which a rule can match, and only those are scanned for it. Rules without such trigrams
scan all documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.common import cut_spans, let, row_key, running, text_of
from feedhouse.session import stored

LIST_DOCUMENTS = 2_000   # documents whose postings stand together in one row of the index
GAP = "\0"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern and the least length of one of its groups (0: the match)."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


BASE_RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
]
MORE_RULES = [
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
]


def _alternatives(parts) -> list[str]:
    """What a match must contain, as alternatives; GAP stands for any text in between."""
    found = [""]
    for kind, value in parts:
        if kind is op.LITERAL:
            options = [chr(value).lower()]
        elif kind is op.SUBPATTERN:
            options = _alternatives(value[-1])
        elif kind is op.BRANCH:
            options = [o for branch in value[1] for o in _alternatives(branch)]
        elif kind is op.IN and len(value) <= 5 and all(k is op.LITERAL for k, _ in value):
            options = sorted({chr(v).lower() for _, v in value})
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT):
            least, most, body = value
            inner = _alternatives(body)
            if (least, most) == (0, 1) and len(inner) == 1:
                options = ["", inner[0]]
            else:
                options = [o + GAP for o in inner] if least else [GAP]
        else:
            options = [GAP]
        found = [f + o for f in found for o in options]
        if len(found) > 64:  # too many ways to list: nothing is required from here on
            found = [GAP]
    return found


def trigram_query(pattern: str) -> list[list[str]] | None:
    """Trigrams (lower case) of which all of one inner list occur in any match; None: no such list."""
    query = {tuple(sorted({run[i:i + 3] for run in option.split(GAP) for i in range(len(run) - 2)}))
             for option in _alternatives(parser.parse(pattern))}
    return None if () in query else sorted(map(list, query))


def candidates(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """(key, rules): documents in which rules with required trigrams may match, by the index."""
    queries = {i: q for i, r in enumerate(rules) if (q := trigram_query(r.pattern)) is not None}
    trigrams = sorted({t for q in queries.values() for all_of in q for t in all_of})
    wanted = F.array(*[F.lit(t) for t in trigrams])
    held = let(F.lower(text_of()), lambda t: F.filter(wanted, lambda g: F.contains(t, g)))
    rows = stored(docs.select(row_key().alias("key"), held.alias("held")).where(F.size("held") > 0))
    lists = max(1, rows.count() // LIST_DOCUMENTS)
    index = (rows.groupBy(F.pmod("key", F.lit(lists)).alias("part"))
             .agg(*[F.collect_set(F.when(F.array_contains("held", t), F.col("key"))).alias(f"p{i}")
                    for i, t in enumerate(trigrams)]))
    posting = {t: F.col(f"p{i}") for i, t in enumerate(trigrams)}

    def answer(query):
        either = None
        for all_of in query:
            both = posting[all_of[0]]
            for t in all_of[1:]:
                both = F.array_intersect(both, posting[t])
            either = both if either is None else F.array_union(either, both)
        return either

    def hits_of(rule, query):
        return F.transform(answer(query), lambda k: F.struct(k.alias("key"), F.lit(rule).alias("rule")))

    hits = F.flatten(F.array(*[hits_of(i, q) for i, q in queries.items()]))
    return (index.select(F.explode(hits).alias("h")).groupBy(F.col("h.key").alias("key"))
            .agg(F.collect_set("h.rule").alias("rules")))


def _spans(text: Column, rule: Rule, number: int) -> Column:
    """array<struct<start, kind, end>> of a rule's matches, left to right, without overlaps.

    The pieces between the matches give their places: each match starts where the text before it,
    pieces and matches, ends.
    """
    pattern = F.lit(rule.pattern)
    matches = F.arrays_zip(F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("length"),
                           F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("value"),
                           F.transform(F.split(text, rule.pattern, -1), F.length).alias("before"))

    def spans(found):
        ends = running(F.transform(found, lambda m: m["before"] + F.coalesce(m["length"], F.lit(0))), lambda a, b: a + b)
        return let(ends, lambda until: F.transform(found, lambda m, i: F.struct(
            (F.get(until, i) - m["length"]).alias("start"), F.lit(number).alias("kind"), F.get(until, i).alias("end"),
            m["value"].alias("value"))))

    long_enough = F.filter(let(matches, spans), lambda s: s["value"] >= rule.shortest)
    return F.transform(long_enough, lambda s: F.struct(s["start"], s["kind"], s["end"]))


def find_secrets(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """``docs`` plus secrets: array<struct<start, kind, end>> by start, then kind.

    kind is the rule's place in ``rules``; start and end are code points, end exclusive. Matches of
    one rule do not overlap. A missing or empty text has none; repeated rows are scanned alike.
    """
    rules = BASE_RULES + MORE_RULES if rules is None else rules
    kept = docs.select(*[c for c in docs.columns if c.lower() != "secrets"])
    packed = kept.select(F.struct(*kept.columns).alias("doc"), text_of().alias("text"), row_key().alias("key"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    found = []
    for i, rule in enumerate(rules):
        scanned = trigram_query(rule.pattern) is None
        possible = F.col("text").rlike(rule.pattern)
        if not scanned:
            possible = F.coalesce(F.array_contains("rules", i), F.lit(False)) & possible
        found.append(F.when(possible, _spans(F.col("text"), rule, i)).otherwise(none))
    return (packed.join(candidates(docs, rules), "key", "left")
            .select("doc.*", F.array_sort(F.flatten(F.array(*found))).alias("secrets")))


def as_text(secrets: Column, kinds: list[str]) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in kinds])
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_digest(docs: DataFrame) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans) for every document."""
    rows = find_secrets(docs.select("doc_id", "text"))
    kinds = [r.kind for r in BASE_RULES + MORE_RULES]
    base = F.filter("secrets", lambda s: s["kind"] < len(BASE_RULES))

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(i).alias(f"n_{r.kind}") for i, r in enumerate(BASE_RULES)]
    return rows.select("doc_id", *counts, F.sha2(as_text(base, kinds), 256).alias("base_sha256"),
                       as_text(F.col("secrets"), kinds).alias("spans"))


def redact_secrets(docs: DataFrame, mask: str = "<secret>") -> DataFrame:
    """``docs`` with every secret in text replaced by ``mask``; overlapping spans become one mask."""
    rows = find_secrets(docs)
    return rows.withColumn("text", cut_spans(F.col("text"), F.col("secrets"), mask)).select(*docs.columns)
