"""Secrets in text, found by one automaton for all rules.

Each rule is a prefix pattern followed by a run of characters. The prefixes
are compiled to one deterministic automaton by subset construction over all
rules at once, which is then minimised. A text is read once, byte by byte, whatever
the number of rules. Runs without a prefix are everywhere in plain text, so the
automaton's states count their length; after a prefix, which is rare, the
length is checked where the run ends.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from re import _parser as syntax

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.common import map_texts, packed, unpacked


@dataclass(frozen=True)
class Rule:
    """``prefix`` (a regular expression), then the longest run of ``run``, a character class.

    A match counts if the run has ``least`` characters or more; a shorter one
    still uses up its text. No match may begin inside a prefix and
    end before it, and no prefix may end with optional characters of the run.
    """

    kind: str
    prefix: str
    run: str
    least: int
    any_case: bool = False


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", r"[A-Za-z0-9+/_.=-]", 8, True),
    Rule("access", "AKIA", "[A-Z0-9]", 12),
    Rule("hex", "", "[0-9a-f]", 32),
    Rule("github", "gh[oprsu]_", "[A-Za-z0-9]", 36),
    Rule("slack", "xox[abprs]-", "[A-Za-z0-9-]", 20),
    Rule("private_key", "-----BEGIN ([A-Z]+ )*PRIVATE KEY-----", r"[A-Za-z0-9+/=\r\n]", 64),
)

_CONTINUED = bytes(range(0x80, 0xC0))


def _bytes_of(pattern: str, any_case: bool = False) -> frozenset[int]:
    one = re.compile(pattern.encode(), re.DOTALL | (re.IGNORECASE if any_case else 0))
    return frozenset(b for b in range(256) if one.fullmatch(bytes([b])))


class _Steps:
    """A nondeterministic automaton for a prefix; ``backwards`` reads it from its end."""

    def __init__(self, pattern: str, any_case: bool, backwards: bool = False):
        self.empty: list[set[int]] = [set()]
        self.moves: list[tuple[frozenset[int], int] | None] = [None]
        self.any_case, self.backwards = any_case, backwards
        self.end = self._sequence(syntax.parse(pattern), 0)
        self.start = self.closure({0})

    def _state(self) -> int:
        self.empty.append(set())
        self.moves.append(None)
        return len(self.empty) - 1

    def _sequence(self, parts, at: int) -> int:
        for part in reversed(list(parts)) if self.backwards else parts:
            at = self._part(part, at)
        return at

    def _part(self, part, at: int) -> int:
        kind, value = str(part[0]), part[1]
        if kind == "SUBPATTERN":
            return self._sequence(value[3], at)
        end = self._state()
        if kind == "BRANCH":
            for choice in value[1]:
                first = self._state()
                self.empty[at].add(first)
                self.empty[self._sequence(choice, first)].add(end)
        elif kind == "MAX_REPEAT":
            least, most, inner = value
            for _ in range(least):
                at = self._sequence(inner, at)
            if most == syntax.MAXREPEAT:
                loop = self._state()
                self.empty[at].add(loop)
                self.empty[self._sequence(inner, loop)].add(loop)
                at = loop
            for _ in range(0 if most == syntax.MAXREPEAT else most - least):
                self.empty[at].add(end)
                at = self._sequence(inner, at)
            self.empty[at].add(end)
        elif kind in ("LITERAL", "IN"):
            options = [part] if kind == "LITERAL" else value
            codes = [c for o in options for c in (range(o[1][0], o[1][1] + 1) if str(o[0]) == "RANGE" else [o[1]])]
            both = {ord(c) for code in codes for c in (chr(code).lower(), chr(code).upper())}
            first = self._state()
            self.empty[at].add(first)
            self.moves[first] = (frozenset(both if self.any_case else codes), end)
        else:
            raise ValueError(f"{kind} isn't supported in a secret's prefix")
        return end

    def closure(self, states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            new = self.empty[todo.pop()] - seen
            seen |= new
            todo += new
        return frozenset(seen)

    def step(self, states: frozenset[int], byte: int) -> frozenset[int]:
        moves = (self.moves[s] for s in states)
        return self.closure({m[1] for m in moves if m and byte in m[0]})


class Scanner:
    """All rules in one minimal automaton, as a flat transition array."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        self.runs = [_bytes_of(r.run) for r in rules]
        self.counted = counted = [1 if r.prefix else r.least for r in rules]
        self.back = [_Steps(r.prefix, r.any_case, backwards=True) for r in rules]
        ahead = [_Steps(r.prefix, r.any_case) for r in rules]
        sets = [*self.runs, *(m[0] for a in ahead for m in a.moves if m)]
        signature = [tuple(b in s for s in sets) for b in range(256)]
        classes = {s: i for i, s in enumerate(dict.fromkeys(signature))}
        self.classes = bytes(classes[s] for s in signature)
        sample = [signature.index(s) for s in classes]

        def step(k: int, state, byte: int):
            """A state of one rule: the prefix's states, or the length of the run so far."""
            inside = isinstance(state, int)
            if byte in self.runs[k] and (inside or ahead[k].end in state):
                return min(state + 1 if inside else 1, counted[k] + 1)
            return ahead[k].step(ahead[k].start if inside else state, byte) | ahead[k].start

        first = tuple(a.start for a in ahead)
        known, rows, memo = {first: 0}, [], {}
        for state in (queue := [first]):
            row = []
            for byte in sample:
                to = tuple(memo[x] if (x := (k, s, byte)) in memo else memo.setdefault(x, step(*x)) for k, s in enumerate(state))
                if to not in known:
                    known[to] = len(known)
                    queue.append(to)
                row.append(known[to])
            rows.append(row)
        moves = np.array(rows)
        found = [tuple(k for k, s in enumerate(state) if s == counted[k]) for state in queue]
        kinds = {f: i for i, f in enumerate(dict.fromkeys(sorted(found)))}
        group = np.array([kinds[f] for f in found])
        while True:  # split groups until all states of one behave alike
            now = np.unique(np.column_stack([group, group[moves]]), axis=0, return_inverse=True)[1].ravel()
            if now.max() == group.max():
                break
            group = now
        _, one = np.unique(group, return_index=True)
        order = sorted(range(len(one)), key=lambda g: (bool(found[one[g]]), g))  # those that find something come last
        place = np.argsort(order)
        self.width, self.states = len(sample), len(order)
        self.next = (place[group[moves[one[order]]]] * self.width).ravel().tolist()
        self.first = int(place[group[0]]) * self.width
        self.finds = {i * self.width: found[one[g]] for i, g in enumerate(order) if found[one[g]]}

    def spans(self, text: bytes) -> list[tuple[int, int, int]]:
        """(start, end, rule's position) of all secrets, in code points, by start and rule."""
        state, following, finds = self.first, self.next, min(self.finds, default=1 << 62)
        hits = []
        for at, c in enumerate(text.translate(self.classes)):
            state = following[state + c]
            if state >= finds:
                hits += [(at, k) for k in self.finds[state]]
        spans, last = [], [0] * len(self.rules)
        for at, k in hits:
            start, end = at + 1 - self.counted[k], at + 1
            while end < len(text) and text[end] in self.runs[k]:
                end += 1
            if end - start < self.rules[k].least:
                last[k] = end
                continue
            back, i = self.back[k], start
            states = back.start
            while states:
                if back.end in states:
                    start = i
                if i == last[k]:
                    break
                i -= 1
                states = back.step(states, text[i])
            spans.append((start, end, k))
            last[k] = end
        if not text.isascii():
            count = lambda end: len(text[:end].translate(None, _CONTINUED))
            spans = [(count(start), count(end), k) for start, end, k in spans]
        return sorted(spans, key=lambda s: (s[0], s[2]))


def find_secrets(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The columns ``keep`` and ``spans``, an array of (kind, start, end) by start, then rule.

    Positions are code points, the end exclusive. Matches of one rule do not
    overlap; those of different rules may. Null and empty texts have none.
    """
    scanner = Scanner(rules)

    def scan(texts: list[bytes], _: pa.RecordBatch) -> list[pa.Array]:
        found = [[{"kind": rules[k].kind, "start": a, "end": b} for a, b, k in scanner.spans(t)] for t in texts]
        return [pa.array(found, pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})))]

    return map_texts(docs, scan, "spans array<struct<kind:string,start:bigint,end:bigint>>", list(keep))


def redact(docs: DataFrame, mark: str = "<redacted>", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret replaced by ``mark``; overlapping ones become one mark.

    Texts without secrets stay as they are, null included. ``n_chars``, if
    there, follows the new text.
    """
    scanner = Scanner(rules)

    def clean(texts: list[bytes], _: pa.RecordBatch) -> list[pa.Array]:
        out = []
        for text in texts:
            spans = scanner.spans(text)
            if not spans:
                out.append(None)
                continue
            whole, parts, at = text.decode("utf-8", "replace"), [], 0
            for start, end, _ in spans:
                if start >= at:
                    parts += [whole[at:start], mark]
                at = max(at, end)
            out.append("".join([*parts, whole[at:]]))
        return [pa.array(out, pa.string())]

    rows = packed(docs)
    made = map_texts(rows, clean, "_clean string", rows.columns)
    if "n_chars" in docs.columns:
        kept = F.col("_rest").getField("n_chars")
        new = F.when(F.col("_clean").isNull(), kept).otherwise(F.length("_clean").cast(docs.schema["n_chars"].dataType))
        made = made.withColumn("_rest", F.col("_rest").withField("n_chars", new))
    return unpacked(made.withColumn("text", F.coalesce("_clean", "text")), docs)
