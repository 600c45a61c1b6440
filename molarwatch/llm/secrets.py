"""Secrets in texts: known shapes, and credential values that are costly to guess.

Three patterns find assigned secrets, access key ids and long hexadecimal strings.  Beyond them, the
value after any credential word is judged by how many guesses an informed attacker needs: the
cheapest way to cut it into common words, dates, repeated characters, keyboard walks, readable words
and stretches to be tried character by character.  Every character of such a stretch may be any of the
stretch's kinds, so short values of mixed characters are costly too.  Values such as "changeme" or
"12345678" stay below the limit, and so does any single word.  Links, calls, paths and names of settings
are where a secret comes from, not the secret itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log10

import pyarrow as pa
from pyspark.sql import DataFrame

from molarwatch.llm.common import texts_of

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")  # as every maximal run, kept from 24 characters on
KINDS = ("assign", "access", "hex", "credential")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

# Words that announce a credential, and the value that follows them up to a quote or white space.
CREDENTIAL = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|(?:api|access|private|client|auth)[_-]?key)"""
    r"""["']?[\x20\t]*(?:[:=]|=>)[\x20\t]*(?:"([^"\s]{6,})"|'([^'\s]{6,})'|([^\s"'<>]{6,}))""", re.I | re.A)
CREDENTIAL_WORDS = ("pass", "pwd", "secret", "token", "credential", "key")

# Common passwords and the words they are made of, most used first; a word's rank is its guess count.
COMMON_WORDS = """
123456 password 12345678 qwerty 123456789 12345 1234 111111 1234567 dragon 123123 baseball abc123 football monkey
letmein shadow master 666666 qwertyuiop 123321 mustang michael 654321 superman 1qaz2wsx 7777777 121212 000000 qazwsx
admin root user guest test demo example sample changeme default secret welcome login hello access server database
love sunshine princess flower summer winter spring autumn monday friday january december orange purple yellow silver
green black white blue red star moon tiger eagle happy lucky magic power money house light water stone river
your my the new old good company office manager system service client public private internal external placeholder none null
true false required optional string value here pass word token key code name number email phone
""".split()
KEYBOARD = ("`1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./")
DATE = re.compile(r"(?:(?:19|20)\d\d([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d|(?:19|20)\d\d)")
DATE_COST = log10(365 * 120)

# Characters that a stretch may be made of, and how many there are to try for each.
ALPHABETS = tuple((re.compile(kinds, re.A), log10(size)) for kinds, size in (
    ("[0-9]", 10), ("[a-z]", 26), ("[A-Z]", 26), ("[0-9A-Za-z]", 62), (r"[\s\S]", 95)))
# Letters, each followed by those that often come next to it in English words.
LETTER_PAIRS = {run[0] + after for run in """
abcdfgiklmnprstuvwxy baceijloprsuy cacehiklortu dadegilorsuy eabcdefghilmnopqrstvwxy faefilortuy
gaeghilnorsu haeiorty iabcdefgklmnoprstvxz jeu keins ladefilostuvy mabeimopsu nacdefghiklmnopstuvy
oabcdefgiklmnoprstuvwy padehiloprstuy qu rabcdefgiklmnoprstuvwy sacefhiklmopstuy tacdehiloprstuwy
uabcdegilmnoprst vaeio waehilnors xaceipt yeinoprstw zaei
""".split() for after in run[1:]}
WORD_COST = log10(50_000)  # any word of a language, however long
# Words with the figures and punctuation around them, figures in groups, placeholders, other scripts.
# A loose run of punctuation is none of them; it is matched to be passed over at once.
READABLE = re.compile(r"""
    [A-Za-z]*[^\x00-\x7F]+[A-Za-z\x80-\uffff]*
    | [-_.,:;/()\[\]{}=]*+ (?P<word>[A-Z][a-z]{2,}|[a-z]{3,}|[A-Z]{3,}) [0-9]* [-_.,:;/()\[\]{}=]*
    | (?<![0-9])[0-9]++(?:[-.,:/][0-9]++)+ | \$?\{{1,2}\w{1,64}\}{1,2} | &\w{1,32};
    | (?P<loose>[-_.,:;/()\[\]{}=]+)""", re.A | re.X)


def _neighbours() -> dict[str, set[str]]:
    """Keys beside each key, in its row and the rows above and below."""
    at = {key: (row, col) for row, keys in enumerate(KEYBOARD) for col, key in enumerate(keys)}
    return {a: {b for b, (r2, c2) in at.items() if b != a and abs(r - r2) <= 1 and abs(c - c2) <= 1} for a, (r, c) in at.items()}


def readable(value: str) -> dict[int, tuple[int, float]]:
    """Ends and costs of readable text, by where it starts: a word with what is attached to it, a group
    of figures, a placeholder, another script.  A word need not be known, but at least four in five
    of its letter pairs are usual ones.  It costs the same however long it is."""
    found = {}
    for m in READABLE.finditer(value):
        word = (m["word"] or "").lower()
        if m["loose"] or 5 * sum(a + b in LETTER_PAIRS for a, b in zip(word, word[1:])) < 4 * (len(word) - 1):
            continue
        digits = sum(c.isdigit() for c in m[0])
        found[m.start()] = m.end(), digits + (WORD_COST if word or not m[0].isascii() else 1.0)
    return found


def is_reference(value: str) -> bool:
    """Whether a value only says where the secret is: a link, a call, an indexed or dotted name, a path.
    It has their punctuation, and at least seven in ten of its other characters are readable."""
    if not re.search(r"://|\w[./]\w|\w[(\[]|^[./~$%{]", value):
        return False
    spans = readable(value)
    letters = [i for i, c in enumerate(value) if c.isalnum()]
    return 10 * sum(any(a <= i < b for a, (b, _) in spans.items()) for i in letters) >= 7 * len(letters)


class GuessCost:
    """The decimal logarithm of the guesses needed for a value.  ``words`` are ranked, common first."""

    def __init__(self, words: list[str] | None = None):
        self.rank = {}
        for word in words or COMMON_WORDS:
            self.rank.setdefault(word.lower(), len(self.rank) + 1)
        self.longest = max(map(len, self.rank))
        self.beside = _neighbours()

    def spans(self, value: str, at: int) -> Iterator[tuple[int, float]]:
        """Ends and costs of the guessable spans that start at ``at``."""
        low = value[at:at + self.longest].lower()
        for end in range(3, len(low) + 1):
            if rank := self.rank.get(low[:end]):
                plain = value[at:at + end].islower() or value[at:at + end].isdigit()
                yield at + end, log10(rank + 1) + (0 if plain else log10(2))
        if date := DATE.match(value, at):
            yield date.end(), DATE_COST
        for follows, keys in ((lambda a, b: a == b, 95), (lambda a, b: b in self.beside.get(a, ()), 47),
                              (lambda a, b: abs(ord(a) - ord(b)) == 1, 62)):
            end = at + 1
            while end < len(value) and follows(value[end - 1].lower(), value[end].lower()):
                end += 1
            if end - at >= 3:
                # A run may end anywhere; one of over 32 characters ends there or is taken whole.
                for stop in {*range(at + 3, min(end, at + 32) + 1), end}:
                    # A walk may turn at every key; a repeat or an ascending run may not.
                    turns = (stop - at) * log10(2) if keys == 47 else log10(stop - at)
                    yield stop, log10(keys) + turns

    def __call__(self, value: str) -> float:
        """The cheapest segmentation into guessable spans, readable text and stretches to be tried.  Each
        character of such a stretch costs as much as the smallest alphabet that holds the whole stretch."""
        never = float("inf")
        known = [0.0] + [never] * len(value)  # cheapest ways to each place that end in a guessable span
        tried = [never] * len(ALPHABETS)  # and those that end within a stretch of each alphabet
        skip_until, plain = 0, readable(value)
        for at, char in enumerate(value):
            cost = min(known[at], *tried)
            if at in plain:
                end, extra = plain[at]
                known[end] = min(known[end], cost + extra)
            tried = [min(t, known[at]) + each if kinds.match(char) else never for t, (kinds, each) in zip(tried, ALPHABETS)]
            if at < skip_until:
                continue
            for end, extra in self.spans(value, at):
                known[end] = min(known[end], cost + extra)
                if end - at > 64:  # a long run is one span; its own suffixes cannot be cheaper
                    skip_until = end
        return min(known[-1], *tried)


def find_secrets(text: str, cost: GuessCost, min_guesses: float = 10.0) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start, then kind.  A ``credential`` span covers the value
    of a credential context that takes at least ``10 ** min_guesses`` guesses."""
    found, lower = [], text.lower()
    if any(w in lower for w in ASSIGN_WORDS):
        found += [(0, *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(1, *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(2, *m.span()) for m in HEX.finditer(text)]
    if any(w in lower for w in CREDENTIAL_WORDS):
        found += [(3, *m.span(m.lastindex)) for m in CREDENTIAL.finditer(text)
                  if not is_reference(m[m.lastindex]) and cost(m[m.lastindex]) >= min_guesses]
    return [(KINDS[k], a, b) for k, a, b in sorted(found, key=lambda f: (f[1], f[0]))]


SPANS = "array<struct<kind: string, start: long, end: long>>"
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def scan_secrets(docs: DataFrame, min_guesses: float = 10.0, words: list[str] | None = None) -> DataFrame:
    """``doc_id, spans`` for every document of ``docs`` (``doc_id``, ``text``).

    A null or empty text has no spans; repeated rows each get their row."""
    def scanned(batches):
        cost = GuessCost(words)
        for batch in batches:
            rows = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t.as_py(), cost, min_guesses)]
                    for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, _ARROW_SPANS)], ["doc_id", "spans"])
    return texts_of(docs).mapInArrow(scanned, f"doc_id long, spans {SPANS}")


def redact_secrets(docs: DataFrame, mark: str = "[secret]", min_guesses: float = 10.0, words: list[str] | None = None) -> DataFrame:
    """``docs`` with every found span replaced by ``mark``, overlapping spans by one.

    All rows and columns are kept, whatever their names; null texts stay null, and ``n_chars``, if
    present, is counted again."""
    at, has_count = docs.columns.index("text"), "n_chars" in docs.columns

    def redacted(batches):
        cost = GuessCost(words)
        for batch in batches:
            texts = []
            for value in batch.column(at):
                text = value.as_py()
                parts, done, covered = [], 0, 0
                for _, start, end in find_secrets(text, cost, min_guesses) if text else ():
                    if start >= covered:
                        parts += [text[done:start], mark]
                    done = covered = max(covered, end)
                texts.append("".join([*parts, text[done:]]) if parts else text)
            batch = batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
            if has_count:
                k = batch.schema.get_field_index("n_chars")
                sizes = pa.array([None if t is None else len(t) for t in texts], batch.schema.field(k).type)
                batch = batch.set_column(k, batch.schema.field(k), sizes)
            yield batch

    return docs.mapInArrow(redacted, docs.schema)
