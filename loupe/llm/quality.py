"""Quality rules: decision lists learned from labelled text statistics.

Each rule is a conjunction of thresholds that marks poor text. Sequential
covering grows a rule condition by condition on one part of the labelled rows,
prunes it on the other part, takes the rows it covers away and goes on. The list
becomes one Spark conditional expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loupe.llm.batches import WORD, add_from_text

SYMBOLS = "#*$%&|<>"
UPPER = bytes(range(65, 91))
MARKS = b"!?\"()/:;=@[\\]^_`{}~+" + SYMBOLS.encode()
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_lines")
FEATURES = {
    "chars_per_word": ("word_chars", "n_words"), "symbol_share": ("n_symbols", "word_chars"), "mark_share": ("n_marks", "word_chars"),
    "upper_share": ("n_upper", "word_chars"), "repeat_share": ("n_repeat_words", "n_words"), "dup_line_share": ("n_dup_lines", "n_lines"),
}


def repeated_words(words: list[str], window: int = 5) -> int:
    """How many words lie in a run of ``window`` words that occurs more than once."""
    if len(words) <= window:
        return 0
    numbers: dict[str, int] = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    runs, kinds = codes[:len(codes) - window + 1], len(numbers)
    for k in range(1, window):
        if runs.max() >= (1 << 62) // kinds:
            runs = np.unique(runs, return_inverse=True)[1]
        runs = runs * kinds + codes[k:len(codes) - window + 1 + k]
    _, inverse, counts = np.unique(runs, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[inverse] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def counter():
    """A function from a text to its ``COUNTS``."""
    words_in = re.compile(WORD).findall

    def count(text: str) -> tuple[int, ...]:
        words, raw = words_in(text), text.encode()
        without = lambda chars: len(raw) - len(raw.translate(None, chars))
        lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
        return (len(words), sum(map(len, words)), without(SYMBOLS.encode()), len(lines) - len(set(lines)),
                repeated_words(words), without(UPPER), without(MARKS), len(lines))

    return count


def text_statistics(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds the ``COUNTS`` of each whole text; a null text has no words. Columns of these names are replaced."""
    def make():
        count = counter()
        return lambda texts: list(zip(*map(count, texts.fill_null("").to_pylist())))

    return add_from_text(docs, make, {c: ("bigint", pa.int64()) for c in COUNTS}, text_col, keep)


@dataclass(frozen=True)
class Rule:
    """Conditions (feature, whether at least, threshold) that all hold for poor text."""

    conditions: tuple[tuple[str, bool, float], ...]

    def covers(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return np.logical_and.reduce([values[f] >= t if least else values[f] < t for f, least, t in self.conditions])

    def column(self) -> Column:
        out = F.lit(True)
        for f, least, t in self.conditions:
            part, whole = FEATURES[f]
            value = F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)
            out &= value >= t if least else value < t
        return out


def purity(rule: Rule, values: dict[str, np.ndarray], poor: np.ndarray) -> float:
    """Share of poor rows among those covered, drawn towards one half where few are."""
    covered = rule.covers(values)
    return (np.count_nonzero(poor & covered) + 1) / (np.count_nonzero(covered) + 2)


def grow(values: dict[str, np.ndarray], poor: np.ndarray, most: int = 3) -> Rule | None:
    """Adds the condition with the largest information gain until no good row is covered."""
    conditions: tuple = ()
    inside = np.ones(len(poor), bool)
    while len(conditions) < most and np.any(inside & ~poor) and np.any(inside & poor):
        now, best, found = np.log2(np.mean(poor[inside])), 1e-9, None
        for f, v in values.items():
            for t in np.unique(np.quantile(v[inside], np.linspace(0, 1, 65)[1:])):
                for least in (True, False):
                    part = inside & ((v >= t) == least)
                    hits = np.count_nonzero(part & poor)
                    gain = hits * (np.log2(hits / np.count_nonzero(part)) - now) if hits else 0
                    if gain > best:
                        best, found = gain, (f, least, float(t))
        if not found:
            break
        conditions += (found,)
        inside = Rule(conditions).covers(values)
    return Rule(conditions) if conditions else None


def learn_rules(values: dict[str, np.ndarray], poor: np.ndarray, sure: float = 0.8, most: int = 12, seed: int = 1) -> list[Rule]:
    """An ordered list of rules, each with at least the share ``sure`` of poor rows among those it covers."""
    rules: list[Rule] = []
    growing = np.random.default_rng(seed).random(len(poor)) < 2 / 3
    while len(rules) < most:
        part = lambda which: ({f: v[which] for f, v in values.items()}, poor[which])
        rule = grow(*part(growing))
        if rule is None:
            break
        shorter = [Rule(rule.conditions[:k]) for k in range(1, len(rule.conditions) + 1)]
        rule = max(shorter, key=lambda r: purity(r, *part(~growing)))
        if purity(rule, *part(~growing)) < sure:
            break
        rules.append(rule)
        rest = ~rule.covers(values)
        values, poor, growing = {f: v[rest] for f, v in values.items()}, poor[rest], growing[rest]
    return rules


def learn_from_labels(
    docs: DataFrame, labels: DataFrame, most: int = 8000, id_col: str = "doc_id", label_col: str = "quality", text_col: str = "text",
) -> list[Rule]:
    """Learns rules from at most ``most`` labelled documents, those with the lowest hashes of their ids.

    A label of 0 marks poor text. Only the counts of this sample reach the driver.
    """
    drawn = labels.filter(F.col(label_col).isNotNull()).select(id_col, label_col).orderBy(F.xxhash64(id_col), label_col).limit(most)
    rows = text_statistics(docs.select(id_col, text_col).join(F.broadcast(drawn), id_col), text_col, [id_col, label_col]).toPandas()
    if rows.empty:
        return []
    rows = rows.sort_values([id_col, label_col])
    values = {f: (rows[a] / rows[b].where(rows[b] > 0, 1)).to_numpy(float) for f, (a, b) in FEATURES.items()}
    return learn_rules(values, (rows[label_col] == 0).to_numpy())


def is_good(rules: list[Rule]) -> Column:
    """The list as one expression over the ``COUNTS``: false by the first rule that holds, else true."""
    out = F.lit(True)
    for rule in reversed(rules):
        out = F.when(rule.column(), F.lit(False)).otherwise(out)
    return out
