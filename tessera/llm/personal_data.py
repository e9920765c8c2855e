"""Personal data in text: fixed patterns, and a semi-Markov conditional random field that adds to them.

The patterns find e-mail addresses, IP addresses, card and phone numbers in
their usual forms.  The field scores whole spans of one to six words by what
they look like as a unit (digits, check sum, punctuation, the words before),
and dynamic programming over these bounded spans picks boundaries and types
together.  It adds secrets (keys and tokens) and forms that the patterns miss,
such as a phone number without its country code.

Only words with a digit or an at sign can be part of an entity.  Any other
word is certain to stand alone, so the best labelling of a text is made up of
the best labellings of the runs between such words.

The field is trained when first used, on examples made from a fixed seed.
"""

from __future__ import annotations

import functools
import random
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.bpe import text_batches
from tessera.llm.common import row_schema

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret")
MAX_WORDS = 6
#: Words whose spans are scored together; the features of one word's spans take about three kilobytes.
BLOCK = 2000
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# a match that fails at the first digit of a run fails at the later ones too, hence the look-behind
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile("[^0-9]")
HINT = re.compile("[0-9@]")
BLANKS = " \t\n\x0b\x0c\r"
BLANK = re.compile(f"[{BLANKS}]")
EDGES = "\"'`,;:!?<>[]{}=|"

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def base_spans(text: str) -> list[Span]:
    """Kind, start and end (exclusive) of what the fixed patterns find, by kind and start."""
    out: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            end = m.end()
            out.append(("email", start, end))
        at = text.find("@", at + 1)
    out += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    out += [("card", *m.span()) for m in CARD.finditer(text) if m.end() - m.start() >= 16 and 16 <= len(d := DIGITS.sub("", m[0])) <= 19 and luhn(d)]
    out += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(DIGITS.sub("", m[0])) <= 15]
    return out


# -- the random field --------------------------------------------------------


def features(span: str, before: str, words: int) -> list[float]:
    """What a span looks like as a whole, given the text right before it."""
    digits = DIGITS.sub("", span)
    n, d = len(span), len(digits)
    hexadecimal = n >= 20 and span.isalnum() and all(c in "0123456789abcdefABCDEF" for c in span)
    letters = sum(map(str.isalpha, span)) if n < 200 else n - d
    name, _, domain = span.partition("@")
    dots = span.count(".")
    return [
        1.0, words == 1, words == 2, words == 3, words > 3, d == 0, 1 <= d <= 6, 7 <= d <= 9, 10 <= d <= 12, 13 <= d <= 15, 16 <= d <= 19, d > 19,
        16 <= d <= 19 and letters == 0 and luhn(digits), letters == 0, 0 < letters < n // 2, letters >= n // 2,
        bool(name and domain), bool(name) and "." in domain.strip("."), dots == 3 and d >= 4 and letters == 0 and words == 1, dots > 3, 0 < dots < 3,
        span[:1] == "+", span[:1] == "(", ")" in span and "-" in span, span.count("-") == 2, "/" in span or ":" in span,
        hexadecimal, n >= 20 and 0 < d and letters > 0 and words == 1 and "@" not in span, n > 80,
        bool(re.search(r"(?i)(?:token|key|secret|passw\w*|pwd)\W*$", before)), bool(re.search(r"(?i)(?:call|phone|tel|mobile)\W*$", before)),
    ]


def spans_of(words: list[tuple[int, int]], first: int = 0, stop: int | None = None) -> list[tuple[int, int]]:
    """First and one past the last word of every candidate span that starts at the words ``first`` to ``stop``."""
    return [(i, j) for i in range(len(words))[first:stop] for j in range(i + 1, min(i + MAX_WORDS, len(words)) + 1)]


def trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """The span without quotes and punctuation around it."""
    while start < end and text[start] in EDGES:
        start += 1
    while start < end and text[end - 1] in EDGES + ".":
        end -= 1
    return start, end


def describe(text: str, words: list[tuple[int, int]], spans: list[tuple[int, int]]) -> list[list[float]]:
    """Features of candidate spans of a run of words."""
    out = []
    for i, j in spans:
        start, end = trimmed(text, words[i][0], words[j - 1][1])
        out.append(features(text[start:end], text[max(0, start - 16):start], j - i))
    return out


def runs(text: str) -> list[list[tuple[int, int]]]:
    """Runs of neighbouring words that hold a digit or an at sign."""
    words: list[tuple[int, int]] = []
    end = 0
    while m := HINT.search(text, end):
        start = max(text.rfind(c, end, m.start()) for c in BLANKS) + 1
        stop = BLANK.search(text, m.end())
        words.append((max(start, end), stop.start() if stop else len(text)))
        end = words[-1][1]
    out: list[list[tuple[int, int]]] = []
    for word in words:
        if out and word[0] - out[-1][-1][1] == 1:
            out[-1].append(word)
        else:
            out.append([word])
    return out


def example(rng: random.Random) -> tuple[str, list[Span]]:
    """A made-up line with its entities."""
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    word = lambda: "".join(rng.choice("abcdefghijklmnoprstuvw") for _ in range(rng.randint(2, 9)))

    def card() -> str:
        stem = digits(15)
        number = stem + next(c for c in "0123456789" if luhn(stem + c))
        sep = rng.choice(["", " ", "-"])
        return sep.join(number[k:k + 4] for k in range(0, 16, 4))

    def phone() -> str:
        lead = rng.choice(["+1 ", "+44 ", "", "", "1-"])
        return lead + rng.choice(["({}) {}-{}", "{}-{}-{}", "{}.{}.{}"]).format(digits(3), digits(3), digits(4))

    make = {
        "email": lambda: f"{word()}{rng.choice(['', '.', '_'])}{rng.choice([word(), digits(2)])}@{word()}.{rng.choice(['com', 'org', 'example.net'])}",
        "ip": lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)),
        "card": card, "phone": phone,
        "secret": lambda: "".join(rng.choice("0123456789abcdef") for _ in range(rng.choice([32, 40, 64]))),
    }
    plain = [lambda: digits(rng.randint(1, 9)), lambda: f"{digits(1)}.{digits(2)}", lambda: f"20{digits(2)}-{digits(2)}-{digits(2)}", lambda: f"{digits(2)}:{digits(2)}",
             lambda: f"{digits(1)}.{digits(1)}.{digits(2)}", lambda: f"{word()}{digits(2)}", lambda: f"${digits(3)},{digits(3)}", lambda: f"@{word()}", lambda: digits(rng.randint(20, 26)),
             lambda: f"https://{word()}.com/{word()}/{digits(4)}", lambda: f"{digits(3)} {digits(3)} {digits(3)}", lambda: f"{digits(4)}/{digits(4)}",
             lambda: next(d for d in iter(lambda: digits(rng.randint(16, 19)), None) if not luhn(d))]
    text, found = word(), []
    for _ in range(rng.randint(1, 4)):
        text += " " + " ".join(word() for _ in range(rng.randint(0, 2)))
        text = text.rstrip() + " "
        if rng.random() < 0.5:
            text += rng.choice(plain)()
            continue
        kind = rng.choice(KINDS)
        quote = '"' if kind == "secret" and rng.random() < 0.7 else ""
        text += (rng.choice(["token = ", "key: ", ""]) if kind == "secret" else "") + quote
        value = make[kind]()
        found.append((kind, len(text), len(text) + len(value)))
        text += value + quote + rng.choice(["", "", ",", "."])
    return text, found


def field_scores(rows: list[list[float]], weights: np.ndarray) -> np.ndarray:
    """Score of every span as each kind and, in the last column, as no entity."""
    return np.asarray(rows, float) @ weights


@functools.lru_cache(maxsize=1)
def trained_field(examples: int = 600, rounds: int = 60) -> np.ndarray:
    """Weights that maximise the likelihood of the examples' labellings, by gradient ascent."""
    rng, lines = random.Random(7), []
    for _ in range(examples):
        text, found = example(rng)
        for words in runs(text):
            gold = {(start, end): KINDS.index(kind) for kind, start, end in found}
            labels = [gold.get(trimmed(text, words[i][0], words[j - 1][1]), -1) for i, j in spans_of(words)]
            lines.append((words, describe(text, words, spans_of(words)), labels))
    x = np.array([row for _, rows, _ in lines for row in rows], float)
    weights, none = np.zeros((x.shape[1], len(KINDS) + 1)), len(KINDS)
    target, offset, order = np.zeros((len(x), none + 1)), 0, []
    for words, rows, labels in lines:
        spans = spans_of(words)
        inside = {k for (i, j), kind in zip(spans, labels) if kind >= 0 for k in range(i, j)}
        for k, ((i, j), kind) in enumerate(zip(spans, labels)):
            if kind >= 0:
                target[offset + k, kind] = 1
            elif j == i + 1 and i not in inside:
                target[offset + k, none] = 1
        order.append((offset, len(words), spans))
        offset += len(rows)
    moments = np.zeros_like(weights)
    for _ in range(rounds):
        score = x @ weights
        expected = np.zeros_like(target)
        for offset, n, spans in order:
            ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
            ahead[0] = behind[n] = 0
            own = score[offset:offset + len(spans)].copy()
            own[[j > i + 1 for i, j in spans], none] = -np.inf  # words outside entities stand alone
            total = np.logaddexp.reduce(own, axis=1)
            for k, (i, j) in enumerate(spans):
                ahead[j] = np.logaddexp(ahead[j], ahead[i] + total[k])
            for k in range(len(spans) - 1, -1, -1):
                i, j = spans[k]
                behind[i] = np.logaddexp(behind[i], total[k] + behind[j])
            first, last = np.array(spans).T
            expected[offset:offset + len(spans)] = np.exp(own + (ahead[first] + behind[last] - ahead[n])[:, None])
        slope = x.T @ (target - expected) - 0.1 * weights
        moments += slope**2
        weights += slope / np.sqrt(moments + 1e-9)
    return weights


class Labelling:
    """The best labelling of a run of ``n`` words, from the scores of its spans in order of their first word."""

    def __init__(self, n: int):
        self.best = array("d", [0.0]) + array("d", [-np.inf]) * n
        self.width, self.kind = bytearray(n + 1), bytearray(n + 1)  # of the last span of the best labelling up to each word

    def add(self, spans: list[tuple[int, int]], score: np.ndarray) -> None:
        """Go on with the next spans; all spans of a first word come together."""
        none, best = len(KINDS), self.best
        kinds = score[:, :none].argmax(axis=1)
        value = score[np.arange(len(spans)), kinds].tolist()
        for k, (i, j) in enumerate(spans):
            if best[i] + value[k] > best[j]:
                best[j], self.width[j], self.kind[j] = best[i] + value[k], j - i, kinds[k]
            if j == i + 1 and best[i] + score[k, none] >= best[j]:
                best[j], self.width[j], self.kind[j] = best[i] + score[k, none], 1, none

    def entities(self) -> list[tuple[int, int, str]]:
        """First and one past the last word and the kind of each entity."""
        out, j = [], len(self.best) - 1
        while j:
            i = j - self.width[j]
            if self.kind[j] != len(KINDS):
                out.append((i, j, KINDS[self.kind[j]]))
            j = i
        return out[::-1]


def added_spans(texts: list[str], weights: np.ndarray) -> list[list[Span]]:
    """What the field finds in each text."""
    out: list[list[Span]] = [[] for _ in texts]

    def label(part: list[tuple[int, list[tuple[int, int]], Labelling, int]]) -> None:
        spans = [spans_of(words, first, first + BLOCK) for _, words, _, first in part]
        scores = field_scores([r for (k, words, _, _), own in zip(part, spans) for r in describe(texts[k], words, own)], weights)
        at = 0
        for (k, words, labelling, first), own in zip(part, spans):
            labelling.add(own, scores[at:at + len(own)])
            at += len(own)
            if first + BLOCK >= len(words):
                out[k] += [(kind, *trimmed(texts[k], words[i][0], words[j - 1][1])) for i, j, kind in labelling.entities()]

    part, size = [], 0
    for k, text in enumerate(texts):
        for words in runs(text):
            labelling = Labelling(len(words))
            for first in range(0, len(words), BLOCK):
                part.append((k, words, labelling, first))
                size += min(BLOCK, len(words) - first)
                if size >= BLOCK:
                    label(part)
                    part, size = [], 0
    if part:
        label(part)
    return out


def all_spans(base: list[Span], added: list[Span]) -> list[Span]:
    """The base spans and those added ones that touch none of them, by kind and start."""
    covered = sorted((start, end) for _, start, end in base)
    starts = [start for start, _ in covered]
    reach = np.maximum.accumulate([end for _, end in covered]) if covered else []
    free = [s for s in added if s[1] < s[2] and not ((k := int(np.searchsorted(starts, s[2]))) and reach[k - 1] > s[1])]
    return sorted(base + free, key=lambda s: (KINDS.index(s[0]), s[1]))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Personal data of every document.

    documents: ``text`` (null: empty) and any other columns, which come back in
    the struct ``row``.  Returns ``row``, ``text`` and two arrays of structs
    (``kind``, ``first``, ``last``; code points, ``last`` exclusive): ``base`` for the patterns and
    ``spans`` for the patterns and the field together.  One row per input row.
    """
    weights = trained_field()
    span = pa.list_(pa.struct([("kind", pa.string()), ("first", pa.int64()), ("last", pa.int64())]))
    entry = lambda found: [dict(zip(("kind", "first", "last"), s)) for s in found]

    def run(batches):
        for batch in text_batches(batches):
            own = batch["text"].to_pylist()
            base = [base_spans(t) for t in own]
            every = [all_spans(b, a) for b, a in zip(base, added_spans(own, weights))]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["text"], pa.array(map(entry, base), span), pa.array(map(entry, every), span)], ["row", "text", "base", "spans"])

    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "text"]).alias("row"),
                            F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = "array<struct<kind:string,first:bigint,last:bigint>>"
    return rows.mapInArrow(run, row_schema(rows, f"text string, base {found}, spans {found}"))


def masked(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    parts, end = [], 0
    merged: list[list] = []
    for kind, start, stop in sorted(spans, key=lambda s: (s[1], -s[2])):
        if merged and start < merged[-1][2]:
            merged[-1][2] = max(merged[-1][2], stop)
        else:
            merged.append([kind, start, stop])
    for kind, start, stop in merged:
        parts += [text[end:start], f"[{kind}]"]
        end = stop
    return "".join([*parts, text[end:]])


def mask_personal_data(found: DataFrame) -> DataFrame:
    """``row`` and ``text`` of ``find_personal_data`` with all spans masked."""

    def run(batches):
        for batch in text_batches(batches):
            spans = [[(s["kind"], s["first"], s["last"]) for s in own] for own in batch["spans"].to_pylist()]
            out = [masked(t, s) if s else t for t, s in zip(batch["text"].to_pylist(), spans)]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(out, pa.string())], ["row", "text"])

    return found.select("row", "text", "spans").mapInArrow(run, row_schema(found, "text string"))
