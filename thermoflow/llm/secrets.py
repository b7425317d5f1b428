"""Secret scans over an inverted trigram index, in DataFrame functions only.

Every rule's pattern is turned into a Boolean trigram query: alternatives, each a set of
trigrams that any match must contain.  The index holds the postings of those trigrams.
Intersecting postings gives the candidate documents of a rule, and only these are searched
with its pattern.  A rule with an alternative without trigrams has no such filter and is
run over every document.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _parser as pattern_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.tables import written


@dataclass(frozen=True)
class Rule:
    """A kind of secret.  ``least`` is the length that group ``group`` of a match must have.

    Patterns use the syntax that Java's and Python's expressions share, and ASCII literals.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = [
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
]
MORE_RULES = [
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("bearer", r"(?i:authorization: ?bearer) +([A-Za-z0-9._~+/=-]+)", 1, 16),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("url_login", r"[a-z]+://[A-Za-z0-9._-]+:[^\x20@/:\"']+@[A-Za-z0-9.-]+"),
]
SPANS = "array<struct<start: int, rank: int, end: int, kind: string>>"


def _literals(parsed, states: list[tuple[tuple[str, ...], str]]) -> list[tuple[tuple[str, ...], str]]:
    """Extend alternatives (finished literals, literal being read) by a parsed pattern."""
    for op, value in parsed:
        op = str(op)
        if op == "LITERAL":
            states = [(done, now + chr(value)) for done, now in states]
        elif op == "SUBPATTERN":
            states = _literals(value[3], states)
        elif op == "BRANCH":
            states = [s for branch in value[1] for s in _literals(branch, states)]
        elif op == "MAX_REPEAT" and value[:2] == (0, 1):
            states = states + _literals(value[2], states)
        else:
            if op == "MAX_REPEAT" and value[0]:
                states = _literals(value[2], states)
            states = [(done + (now,), "") for done, now in states]
    return list(dict.fromkeys(states))


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams, one of which every match contains in full.

    An empty list means that the pattern has no mandatory trigrams.
    """
    alternatives = []
    for done, now in _literals(pattern_parser.parse(pattern), [((), "")]):
        runs = [run.lower() for run in (*done, now)]
        alternatives.append(frozenset(run[i : i + 3] for run in runs for i in range(len(run) - 2)))
    return [] if frozenset() in alternatives else sorted(set(alternatives), key=sorted)


def candidates(docs: DataFrame, rules: list[Rule], id_col: str, text_col: str) -> DataFrame:
    """``id, rules``: the documents that the index can't rule out, with the kinds to search."""
    terms = [(r.kind, k, t, len(query)) for r in rules for k, query in enumerate(trigram_query(r.pattern)) for t in sorted(query)]
    low = docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("low")).where("id is not null")
    present = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), t) for t in sorted({t for _, _, t, _ in terms})]))
    postings = low.select("id", F.explode(present).alias("trigram")).distinct()
    query = docs.sparkSession.createDataFrame(terms, "kind string, alternative int, trigram string, needed int")
    hits = postings.join(F.broadcast(query), "trigram").groupBy("id", "kind", "alternative").agg(F.count("*").alias("n"), F.first("needed").alias("needed"))
    return hits.where("n = needed").groupBy("id").agg(F.collect_set("kind").alias("rules"))


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """Code point ranges of a rule's matches: lengths of matches and of what lies between."""
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    between = F.split(text, rule.pattern, -1)
    lengths = F.arrays_zip(F.transform(between, F.length).alias("gap"), whole.alias("match"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(state: Column, item: Column) -> Column:
        begin = state["at"] + item["gap"]
        end = begin + F.coalesce(F.length(item["match"]), F.lit(0))
        long_enough = F.length(F.regexp_extract(item["match"], rule.pattern, rule.group)) >= rule.least
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(long_enough, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(lengths, start, step, lambda state: state["spans"])
    return F.when(text.rlike(rule.pattern), found).otherwise(F.array().cast(SPANS))


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: list[Rule] | None = None,
    out: str = "secrets",
) -> DataFrame:
    """``docs`` with the secrets of each text in column ``out``, sorted by start, then rule order.

    Matches of one rule don't overlap and are taken from the left; those shorter than the
    rule asks for are dropped.  Null and empty texts have no secrets.  Rows without an id are
    searched with every rule.
    """
    rules = [*BASE_RULES, *MORE_RULES] if rules is None else rules
    indexed = [r for r in rules if trigram_query(r.pattern)]
    # Stored first: its size is then known, and Spark broadcasts it only below its threshold.
    found = written(candidates(docs, indexed, id_col, text_col), "secrets").select(F.col("id").alias("__candidate_id"), F.col("rules").alias("__candidate_rules"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    each = []
    for rank, rule in enumerate(rules):
        spans = _spans(text, rule, rank)
        if rule in indexed:
            spans = F.when(F.array_contains("__candidate_rules", rule.kind) | F.col(id_col).isNull(), spans).otherwise(F.array().cast(SPANS))
        each.append(spans)
    joined = docs.join(found, F.col(id_col) == F.col("__candidate_id"), "left")
    return joined.withColumn(out, F.array_sort(F.concat(*each))).drop("__candidate_id", "__candidate_rules")


def written_out(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined; ends are exclusive."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mask``; columns and rows stay.

    Secrets that overlap or touch become one mask.  A column ``n_chars`` follows the new text.
    """
    text = F.col(text_col)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def step(state: Column, span: Column) -> Column:
        apart = (span["start"] >= state["at"]) & ((span["start"] > state["at"]) | (state["at"] == 0))
        kept = F.concat(state["done"], F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit(mask))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(apart, kept).otherwise(state["done"]).alias("done"))

    masked = F.aggregate("__secret_spans", start, step, lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.length(text))))
    found = find_secrets(docs, id_col, text_col, out="__secret_spans")
    changed = found.withColumn(text_col, F.when(F.size("__secret_spans") > 0, masked).otherwise(text))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(F.size("__secret_spans") > 0, F.length(text_col).cast("long")).otherwise(F.col("n_chars")))
    return changed.select(*docs.columns)
