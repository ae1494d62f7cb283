"""Secret scanning through a trigram index.

Each rule's regular expression is turned into a Boolean query over the trigrams
that every match must hold. A slice of texts gets posting sets for those
trigrams; intersecting and uniting them gives the candidates, and only these
run the rule's expression. A rule that no trigram is mandatory for scans all.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from re import _constants as ops
from re import _parser as regex_tree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loupe.llm.batches import add_from_text

SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"
SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches whose ``group`` is shorter than ``least`` are dropped."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    flags: int = 0


# A header with its key: up to the END line, if a run of key characters and no other header line lies between,
# else through the key lines, be they broken by line ends, blanks or written-out escapes.
PRIVATE_KEY = r"""
-----BEGIN\x20[A-Z\x20]*PRIVATE\x20KEY-----
(?: (?> (?: (?!-----) (?! [A-Za-z0-9+/=\\]{24} ) [\s\S] )*+ ) [A-Za-z0-9+/=\\]{24}
    [^-]*+ (?: -(?!----) [^-]*+ )*+ -----END\x20[A-Z\x20]*PRIVATE\x20KEY-----
  | (?: \s+ [A-Za-z][A-Za-z0-9-]*+ :\x20 [^\n]*+ )*+
    (?: [\s"',>]*+ [A-Za-z0-9+/=\\]{24,}+ | \r?\n [\x20\t>]*+ [A-Za-z0-9+/=]++ (?= [\x20\t\r]*+ (?: \n | \Z ) ) )++
)?
"""

RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         8, 2, re.IGNORECASE | re.ASCII),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("private_key", PRIVATE_KEY, flags=re.VERBOSE),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
BASE_KINDS = ("assign", "access", "hex")

# A query is True (no condition), a trigram, or ("and" | "or", queries).
Query = bool | str | tuple


def joined(how: str, queries: list[Query]) -> Query:
    if how == "or" and True in queries:
        return True
    rest = list(dict.fromkeys(q for q in queries if q is not True))
    return True if not rest else rest[0] if len(rest) == 1 else (how, tuple(rest))


def exact(tree, most: int = 64) -> set[str] | None:
    """All strings that a part of an expression matches, or None if they are too many."""
    found = {""}
    for op, arg in tree:
        if op is ops.LITERAL:
            more = {chr(arg)}
        elif op is ops.IN and all(o is ops.LITERAL for o, _ in arg):
            more = {chr(c) for _, c in arg}
        elif op is ops.SUBPATTERN:
            more = exact(arg[3])
        elif op is ops.BRANCH:
            parts = [exact(p) for p in arg[1]]
            more = None if None in parts else set().union(*parts)
        elif op is ops.MAX_REPEAT and arg[:2] == (0, 1):
            part = exact(arg[2])
            more = None if part is None else part | {""}
        else:
            more = None
        if more is None or len(found) * len(more) > most:
            return None
        found = {a + b for a in found for b in more}
    return found


def mandatory(tree) -> Query:
    """The trigrams that a match must hold, in lower case."""
    parts: list[Query] = []
    run = {""}

    def end_run() -> None:
        words = [w.lower() for w in sorted(run)]
        parts.append(joined("or", [joined("and", [w[i:i + 3] for i in range(len(w) - 2)]) for w in words]))

    for item in tree:
        more = exact([item])
        if more is not None and len(run) * len(more) <= 64:
            run = {a + b for a in run for b in more}
            continue
        end_run()
        run = {""}
        op, arg = item
        if op is ops.SUBPATTERN:
            parts.append(mandatory(arg[3]))
        elif op is ops.BRANCH:
            parts.append(joined("or", [mandatory(p) for p in arg[1]]))
        elif op is ops.MAX_REPEAT and arg[0] > 0:
            parts.append(mandatory(arg[2]))
    end_run()
    return joined("and", parts)


def trigrams(query: Query) -> set[str]:
    if isinstance(query, tuple):
        return set().union(*map(trigrams, query[1]))
    return {query} if isinstance(query, str) else set()


def candidates(query: Query, postings: dict[str, set[int]], every: set[int]) -> set[int]:
    """The texts that can hold a match: posting sets intersected and united as the query says."""
    if query is True:
        return every
    if isinstance(query, str):
        return postings[query]
    sets = [candidates(q, postings, every) for q in query[1]]
    return set.intersection(*sets) if query[0] == "and" else set.union(*sets)


def scanner(rules: tuple[Rule, ...] = RULES):
    """A function from a slice of texts to each one's spans, by start and then by order of the rules."""
    compiled = [re.compile(r.pattern, r.flags) for r in rules]
    queries = [mandatory(regex_tree.parse(r.pattern, r.flags)) for r in rules]
    needed = sorted(set().union(*map(trigrams, queries)))

    def scan(column: pa.Array) -> list:
        texts = column.fill_null("").to_pylist()
        lower = [text.lower() for text in texts]
        postings = {t: {i for i, text in enumerate(lower) if t in text} for t in needed}
        found: list[list[tuple]] = [[] for _ in texts]
        for order, (rule, pattern, query) in enumerate(zip(rules, compiled, queries)):
            for i in candidates(query, postings, set(range(len(texts)))):
                found[i] += [(m.start(), order, m.end()) for m in pattern.finditer(texts[i])
                             if len(m[rule.group]) >= rule.least]
        return [[[{"kind": rules[k].kind, "start": s, "end": e} for s, k, e in sorted(spans)] for spans in found]]

    return scan


def find_secrets(
    docs: DataFrame, text_col: str = "text", keep: list[str] | None = None, rules: tuple[Rule, ...] = RULES,
) -> DataFrame:
    """Adds ``spans``: kind, start and end of each secret, in code points with an exclusive end.

    Spans of one kind never overlap; those of two kinds may. A null text has
    none. A column named ``spans`` is replaced.
    """
    return add_from_text(docs, lambda: scanner(rules), {"spans": (SPANS, SPANS_ARROW)}, text_col, keep)


def mask_spans(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in square brackets; overlapping spans by the first kind."""
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("done"))

    def mask(state: Column, span: Column) -> Column:
        gap = F.substring(text, (state["at"] + 1).cast("int"), F.greatest(span["start"] - state["at"], F.lit(0)).cast("int"))
        label = F.when(span["start"] >= state["at"], F.concat(F.lit("["), span["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["done"], gap, label).alias("done"))

    whole = F.aggregate(spans, start, mask, lambda s: F.concat(s["done"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
