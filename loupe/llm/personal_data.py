"""Personal data found by expanding anchors.

An Aho-Corasick automaton finds the characters and cues that each kind cannot
do without: at-signs, plus signs before a digit, digits, address schemes and
account cues. From an anchor a small parser walks to the borders of the
candidate and validates it (octets, check digits, digit counts).
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame

from loupe.llm.batches import add_from_text

SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"
SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account")

ALNUM = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789")
DIGITS = frozenset("0123456789")
LOCAL = ALNUM | frozenset("._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
RUN = re.compile(r"[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOGIN = re.compile(r"://[^\s/@:]+:[^\s/@]+@[A-Za-z0-9.-]+")
ACCOUNT = re.compile(r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")

# Characters of an account number by country, without spaces.
LENGTHS = {country: n for n, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}.items() for country in countries.split()}
OPENING = re.compile(r"[A-Z]{2}[0-9]{2}")
OF_LENGTH = {n: re.compile(rf"[A-Z0-9](?:\x20?[A-Z0-9]){{{n - 1}}}(?![A-Za-z0-9])") for n in set(LENGTHS.values())}


def valid_octet(part: str) -> bool:
    """Up to 255, whatever the number of leading zeros."""
    value = part.lstrip("0") or "0"
    return len(value) < 4 and int(value) <= 255


def passes_luhn(digits: str) -> bool:
    """Card check digit: every second digit from the right doubled, digits summed, a multiple of ten."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def valid_account(text: str) -> bool:
    """International bank account number: moved, letters as numbers, remainder 1 modulo 97."""
    code = text.replace(" ", "")
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


class Expander:
    """Candidates of one text; ``taken`` holds where each kind's last candidate ended."""

    def __init__(self, text: str):
        self.text, self.spans, self.taken = text, [], dict.fromkeys(KINDS, 0)

    def add(self, kind: str, start: int, end: int, valid: bool = True) -> None:
        self.taken[kind] = end
        if valid:
            self.spans.append((start, KINDS.index(kind), end))

    def at_sign(self, at: int) -> None:
        start = at
        while start > self.taken["email"] and self.text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := DOMAIN.match(self.text, at + 1)):
            self.add("email", start, m.end())

    def digit(self, at: int) -> None:
        if at >= self.taken["ip"]:
            if m := ADDRESS.match(self.text, at):
                self.add("ip", at, m.end(), all(valid_octet(p) for p in m[0].split(".")))
            else:
                # No match starts later in this run of digits either.
                self.taken["ip"] = RUN.match(self.text, at).end()
        if at >= self.taken["card"]:
            if m := CARD.match(self.text, at):
                digits = re.sub("[^0-9]", "", m[0])
                self.add("card", at, m.end(), 12 <= len(digits) <= 19 and passes_luhn(digits))

    def plus(self, at: int) -> None:
        if at >= self.taken["phone"] and (m := PHONE.match(self.text, at)):
            self.add("phone", at, m.end(), 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15)

    def scheme(self, at: int) -> None:
        if m := LOGIN.match(self.text, at):
            self.add("login", at + 3, m.end())

    def cue(self, at: int) -> None:
        """All account numbers from a cue to the end of its line, or of the next one if the cue ends its own."""
        stop = self.text.find("\n", at + 10)
        stop = len(self.text) if stop < 0 else stop
        for m in OPENING.finditer(self.text, max(at + 4, self.taken["account"]), stop):
            if m.start() >= self.taken["account"] and (end := self.account_end(m.start())):
                self.add("account", m.start(), end)
        # Later cues of this line have nothing left to find.
        self.taken["account"] = max(self.taken["account"], stop)

    def account_end(self, start: int) -> int | None:
        """Where a valid account number ends: at its country's length, else at the last border of groups that fits."""
        if length := LENGTHS.get(self.text[start:start + 2]):
            m = OF_LENGTH[length].match(self.text, start)
            return m.end() if m and valid_account(m[0]) else None
        if not (m := ACCOUNT.match(self.text, start)):
            return None
        ends = [m.end(), *(i for i in range(m.end() - 1, start, -1) if self.text[i] == " ")]
        return next((end for end in ends if valid_account(self.text[start:end])), None)


def finder():
    """A function from a slice of texts to each one's spans, by start and then by order of kinds."""
    import ahocorasick

    anchors = ahocorasick.Automaton()
    for word, kind in [("@", "at_sign"), ("://", "scheme"), ("IBAN", "cue"), ("iban", "cue"),
                       *[(d, "digit") for d in sorted(DIGITS)], *[("+" + d, "plus") for d in sorted(DIGITS)]]:
        anchors.add_word(word, (kind, len(word) - 1))
    anchors.make_automaton()

    def find(text: str) -> list[dict]:
        own = Expander(text)
        for end, (kind, back) in anchors.iter(text):
            getattr(own, kind)(end - back)
        return [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in sorted(own.spans)]

    return lambda texts: [[find(text) for text in texts.fill_null("").to_pylist()]]


def find_personal_data(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds ``spans``: kind, start and end of each find, in code points with an exclusive end.

    Spans of one kind never overlap; those of two kinds may. A null text has
    none. A column named ``spans`` is replaced.
    """
    return add_from_text(docs, finder, {"spans": (SPANS, SPANS_ARROW)}, text_col, keep)
