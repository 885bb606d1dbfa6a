"""Personal data in text: certain matches, and candidates that boosted trees judge.

E-mail addresses, IP addresses, payment cards and international phone numbers
have a form that rules can check; they are always found. Much else only looks
like personal data: a phone number without its plus, an account number, an
address written "name at host dot com". Generators propose such spans, which
may overlap. Gradient-boosted trees judge each from its format and from
the words and certain matches near it, and a threshold per kind, set on
examples that the trees never saw, decides.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.common import map_texts, packed, unpacked

BASE = ("email", "ip", "card", "phone")
#: What the generators propose.
GUESSED = ("number", "account", "address")
#: Documents that examples are taken from, examples from them at most, and invented ones beside them.
SAMPLE, EXAMPLES, INVENTED = 4000, 50_000, 6000
#: Share of true spans among those a threshold lets through.
PRECISION = 0.98

_LOCAL = frozenset(chr(c) for c in range(128) if chr(c).isalnum() or chr(c) in "._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9]){11,}+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_PROPOSED = {
    "number": re.compile(r"(?<![\w.,])\(?[0-9][0-9\x20()./-]{5,30}[0-9](?![\w%])"),
    "account": re.compile(r"(?<!\w)[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?!\w)"),
    "address": re.compile(r"(?<=\w)(?:@|\x20?[(\[]at[)\]]\x20?|\x20at\x20)[\w-]{1,63}(?:(?:\.|\x20?[(\[]dot[)\]]\x20?|\x20dot\x20)[\w-]{2,63})+"),
}
#: Words near a number that tell what it is, in English, German, French and Spanish.
PERSONAL = frozenset("""phone telephone tel mobile cell call fax contact reach whatsapp sms ssn passport iban account card licence license
    email mail write telefon handy mobil anrufen konto ausweis karte téléphone portable appeler compte passeport carte courriel
    teléfono móvil llamar cuenta pasaporte tarjeta correo""".split())
IMPERSONAL = frozenset("""order invoice version isbn issn page pages total price part model serial section item year table figure build
    release bestellung rechnung seite preis artikel jahr commande facture prix article année pedido factura página precio artículo año
    population distance result score id sku""".split())
_WORD = re.compile(r"[^\W\d_]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            end = host.end()
            yield start, end
        at = text.find("@", at + 1)


def _luhn(digits: str) -> bool:
    doubled = "".join(str(2 * int(d)) for d in digits[-2::-2])
    return sum(map(int, digits[::-2] + doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(filter("0123456789".__contains__, text))


def certain(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the spans that rules can check, by start, then kind.

    Matches of one kind never overlap. One that fails its check still uses up its text.
    """
    found = [(a, b, "email") for a, b in _emails(text)]
    found += [(m.start(), m.end(), "ip") for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    found += [(m.start(), m.end(), "card") for m in _CARD.finditer(text)
              if 12 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    if "+" in text:
        found += [(m.start(), m.end(), "phone") for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], BASE.index(s[2])))


def proposed(text: str) -> list[tuple[int, int, str]]:
    """Spans that may be personal data, by start. They may overlap each other and the certain ones."""
    found = []
    for kind, pattern in _PROPOSED.items():
        for m in pattern.finditer(text):
            start = m.start()
            if kind == "address":
                while start and m.start() - start < 64 and (text[start - 1].isalnum() or text[start - 1] in _LOCAL):
                    start -= 1
            elif sum(map(str.isdigit, m[0])) < 7:
                continue
            found.append((start, m.end(), kind))
    return sorted(found)


def _checked(text: str) -> int:
    """0 if no rule fits the form of ``text``, 1 if it passes its rule, 2 if it fails."""
    digits = _digits(text)
    if _IP.fullmatch(text):
        return 1 if all(int(p[-4:]) <= 255 for p in text.split(".")) else 2
    if 12 <= len(digits) <= 19 and _CARD.fullmatch(text):
        return 1 if _luhn(digits) else 2
    return 0


#: Highest value of a feature; higher ones count as this.
_TOP = 31


def features(text: str, span: tuple[int, int, str], known: np.ndarray) -> list[int]:
    """Format and context of a span, as small numbers. ``known`` has the starts of certain matches elsewhere.

    The plus of a phone number is no feature, so that the trees can learn from
    those that have one what the others look like. A failed checksum is one.
    """
    start, end, kind = span
    inside = text[start:end]
    groups = [len(g) for g in re.findall(r"[0-9]+", inside)] or [0]
    before = _WORD.findall(text[max(0, start - 60):start].lower())[-4:]
    after = _WORD.findall(text[end:end + 30].lower())[:2]
    near = int(np.abs(known - start).min()) // 20 if len(known) else _TOP
    outer = text[max(0, start - 2):start].strip("+ ")[-1:]
    row = [GUESSED.index(kind), sum(groups), len(groups), max(groups), min(groups), groups[0], groups[-1],
           *(inside.count(c) for c in "(.-/ @"), sum(map(str.isalpha, inside)),
           sum(w in PERSONAL for w in before), sum(w in IMPERSONAL for w in before),
           next((i for i, w in enumerate(reversed(before), 1) if w in PERSONAL), 0),
           next((i for i, w in enumerate(reversed(before), 1) if w in IMPERSONAL), 0),
           sum(w in PERSONAL for w in after), near, outer in tuple("$€£#§v"), " dot " in inside or "(" in inside,
           _checked(inside)]
    return [min(_TOP, int(v)) for v in row]


@dataclass(frozen=True)
class Trees:
    """Gradient-boosted trees of one depth: per tree, the feature and limit of each fork, and the leaves' values."""

    start: float
    forks: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    @staticmethod
    def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.3, least: float = 5.0) -> Trees:
        """Boost the log loss. Each tree's forks are the best by second-order gain over histograms."""
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        start = float(np.log(share / (1 - share)))
        scores, width = np.full(len(rows), start), rows.shape[1]
        forks, limits = np.zeros((trees, 2**depth - 1), int), np.full((trees, 2**depth - 1), _TOP)
        leaves = np.zeros((trees, 2**depth))
        cells = rows + np.arange(width) * (_TOP + 1)
        for tree in range(trees):
            chance = 1 / (1 + np.exp(-scores))
            slope, bend, node = labels - chance, chance * (1 - chance), np.zeros(len(rows), int)
            for level in range(depth):
                for fork in range(2**level - 1, 2**(level + 1) - 1):
                    here = np.flatnonzero(node == fork)
                    sums = [np.bincount(cells[here].ravel(), np.repeat(x[here], width), width * (_TOP + 1)).reshape(width, -1).cumsum(1)
                            for x in (slope, bend)]
                    (g, h), (all_g, all_h) = sums, (s[:, -1:] for s in sums)
                    gain = g**2 / (h + 1) + (all_g - g)**2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
                    gain[(h < least) | (all_h - h < least)] = 0
                    if gain.max() > 1e-6:
                        forks[tree, fork], limits[tree, fork] = np.unravel_index(gain.argmax(), gain.shape)
                    node[here] = 2 * fork + 1 + (rows[here, forks[tree, fork]] > limits[tree, fork])
            leaf = node - (2**depth - 1)
            leaves[tree] = rate * np.bincount(leaf, slope, 2**depth) / (np.bincount(leaf, bend, 2**depth) + 1)
            scores += leaves[tree][leaf]
        return Trees(start, forks, limits, leaves)

    def chances(self, rows: np.ndarray) -> np.ndarray:
        scores, every = np.full(len(rows), self.start), np.arange(len(rows))
        for forks, limits, leaves in zip(self.forks, self.limits, self.leaves):
            node = np.zeros(len(rows), int)
            while len(node) and node[0] < len(forks):
                node = 2 * node + 1 + (rows[every, forks[node]] > limits[node])
            scores += leaves[node - len(forks)]
        return 1 / (1 + np.exp(-scores))


@dataclass(frozen=True)
class Detector:
    """The trees, and per guessed kind the chance from which a span counts."""

    trees: Trees
    thresholds: tuple[float, ...]

    def spans(self, text: str) -> list[tuple[int, int, str]]:
        """All certain spans and the guessed ones that count, by start.

        Of guessed spans that overlap, the longest stays.
        """
        sure, open_ = certain(text), proposed(text)
        if not open_:
            return sure
        taken = np.array([s[:2] for s in sure], int).reshape(-1, 2)
        free = [s for s in open_ if not ((taken[:, 0] < s[1]) & (taken[:, 1] > s[0])).any()]
        if not free:
            return sure
        chances = self.trees.chances(np.array([features(text, s, taken[:, 0]) for s in free]))
        likely = [s for s, chance in zip(free, chances) if chance >= self.thresholds[GUESSED.index(s[2])]]
        added: list[tuple[int, int, str]] = []
        for span in likely:  # by start
            if added and span[0] < added[-1][1]:
                if span[1] - span[0] <= added[-1][1] - added[-1][0]:
                    continue
                added.pop()
            added.append(span)
        return sorted(sure + added, key=lambda s: (s[0], (*BASE, *GUESSED).index(s[2])))


def examples(text: str) -> list[tuple[list[int], bool]]:
    """(features, is personal) of each proposed span; those that are certain matches, or hold one, are personal."""
    sure = certain(text)
    made = []
    for span in proposed(text):
        others = [a for a, b, _ in sure if b <= span[0] or a >= span[1]]
        made.append((features(text, span, np.array(others)), len(others) < len(sure)))
    return made


def invented(count: int = INVENTED, seed: int = 1) -> list[tuple[list[int], bool]]:
    """Examples in made-up sentences: numbers in many formats after words that tell what they are."""
    draw, made = random.Random(seed), []
    formats = ("### ### ####", "(###) ###-####", "###-###-####", "#### ######", "### ## ## ##", "###.###.####", "###-##-####", "#### #### #### ####",
               "#########", "############", "##/########", "####-##-##", "##.##.####", "########")
    words = {True: sorted(PERSONAL), False: sorted(IMPERSONAL)}
    for _ in range(count):
        personal = draw.random() < 0.5
        value, form = "", draw.choice(formats)
        while not value or _checked(value) == (2 if personal else 1):  # what has a checksum is personal only if that is right
            value = re.sub("#", lambda _: draw.choice("123456789"), form)
        if draw.random() < 0.15:
            value = "".join(draw.choices("ABCDEFGH", k=2)) + re.sub("#", lambda _: draw.choice("0123456789"), "## #### #### #### ####")
        if draw.random() < 0.15:
            value = draw.choice(("ann.lee at host dot com", "joe(at)mail(dot)org", "kim [at] work [dot] net") if personal
                                else ("meet at noon.We", "look at version.two", "sold at shop.Then"))
        lead = draw.choice(("", "my ", "the ", "see ", "new ")) + draw.choice(words[personal]) + draw.choice((" ", ": ", " no. ", " number ", " is "))
        if not personal and draw.random() < 0.3:
            lead = draw.choice(("about ", "in the ", "we sold ", "it was ", "with ", "und ", "et ", "de "))
        text = lead + value + draw.choice(("", ".", " and more", ", thanks"))
        made += [(row, personal) for row, _ in examples(text)]
    return made


def fit(docs: DataFrame, sample: int = SAMPLE) -> Detector:
    """Learn from invented sentences and from about ``sample`` documents, chosen by a hash of their id.

    In the documents, certain matches are the examples of personal data, and all other proposed spans those of
    the rest. Texts that repeat teach once.
    """
    place = F.xxhash64("doc_id")
    last = docs.select(place.alias("place")).orderBy("place").limit(sample).agg(F.max("place")).first()[0]
    chosen = docs.where(place <= F.lit(last)).select("text").distinct()

    def learn(texts: list[bytes], _: pa.RecordBatch) -> list[pa.Array]:
        found = [examples(t.decode("utf-8", "replace")) for t in texts]
        return [pa.array([[[*row, int(label)] for row, label in f] for f in found], pa.list_(pa.list_(pa.int32())))]

    seen = (map_texts(chosen, learn, "rows array<array<int>>", []).select(F.explode("rows").alias("row"))
            .orderBy(F.xxhash64("row")).limit(EXAMPLES).collect())
    made = [[*row, int(label)] for row, label in invented()] + [r[0] for r in seen]
    rows = np.array(sorted(made))
    order = np.random.default_rng(1).permutation(len(rows))
    learned, judged = rows[order[len(order) // 4:]], rows[order[: len(order) // 4]]
    trees = Trees.fit(learned[:, :-1], learned[:, -1])
    return Detector(trees, thresholds(trees.chances(judged[:, :-1]), judged[:, 0], judged[:, -1]))


def thresholds(chances: np.ndarray, kinds: np.ndarray, labels: np.ndarray, precision: float = PRECISION) -> tuple[float, ...]:
    """Per guessed kind, the lowest chance from which on enough spans are personal data; above 1 if there is none."""
    found = []
    for kind in range(len(GUESSED)):
        order = np.argsort(-chances[kinds == kind], kind="stable")
        sorted_ = chances[kinds == kind][order]
        right = labels[kinds == kind][order].cumsum() / np.arange(1, len(order) + 1)
        last = np.r_[sorted_[1:] < sorted_[:-1], True][: len(order)]  # equal chances pass together
        fine = np.flatnonzero((right >= precision) & last)
        found.append(float(max(0.5, sorted_[fine[-1]])) if len(fine) else 2.0)
    return tuple(found)


def find(docs: DataFrame, detector: Detector, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``spans``, an array of (kind, start, end) by start, then kind.

    Positions are code points, the end exclusive. Every row is judged by its
    whole text alone, so repeated rows get the same spans. Null and empty texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(detector)

    def scan(texts: list[bytes], _: pa.RecordBatch) -> list[pa.Array]:
        found = [[{"kind": k, "start": a, "end": b} for a, b, k in shared.value.spans(t.decode("utf-8", "replace"))] for t in texts]
        return [pa.array(found, pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})))]

    return map_texts(docs, scan, "spans array<struct<kind:string,start:bigint,end:bigint>>", list(keep))


def redact(docs: DataFrame, detector: Detector) -> DataFrame:
    """``docs`` with the text of each span replaced by its kind, such as ``<email>``; overlapping ones become one.

    Texts without personal data stay as they are, null included, and so do all other columns.
    """
    shared = docs.sparkSession.sparkContext.broadcast(detector)

    def clean(texts: list[bytes], _: pa.RecordBatch) -> list[pa.Array]:
        out = []
        for raw in texts:
            text = raw.decode("utf-8", "replace")
            spans, parts, at = shared.value.spans(text), [], 0
            for start, end, kind in spans:
                if start >= at:
                    parts += [text[at:start], f"<{kind}>"]
                at = max(at, end)
            out.append("".join([*parts, text[at:]]) if spans else None)
        return [pa.array(out, pa.string())]

    rows = packed(docs)
    return unpacked(map_texts(rows, clean, "_clean string", rows.columns).withColumn("text", F.coalesce("_clean", "text")), docs)
