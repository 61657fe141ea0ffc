"""Secrets in documents: fixed patterns, and a linear-chain conditional random field.

Three patterns find the well-known forms (assignments to a password-like name, access keys,
long hexadecimal strings). A conditional random field adds secrets that no pattern names. It
tags every token as the begin or inside of a secret or as outside, from the token's shape, the
signs and words beside it and features of the whole file, and the Viterbi algorithm finds the
best tagging. Most tokens are outside whatever their neighbours' tags are; these part the text
into runs that are decoded one by one with the same result as in one piece.

The model learns from a bounded sample of documents in which the patterns mark the secrets;
names such as "password" are not among its features, so that it also marks secrets assigned to
other names. Each secret is also learned from with random values and signs around it in its
place, since a corpus may hold secrets of one form only, and names put together from a text's
words are learned as no secrets. The tasks cut short pieces out of the sampled texts, and the
driver sees only the features of these.

A missing or empty text has no secrets; repeated rows get equal results.
"""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.tables import slices, whole_text

KINDS = ("assign", "access", "hex", "model")
SCHEMA = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"

#: Documents with a secret that the model learns from, on average, and as many without. One
#: piece of each document is learned from, and one beside it where that holds a secret.
SAMPLE = 1000

#: Times that a secret is also learned from with another value.
REDRAWN = 8

_NAMES = (b"password", b"passwd", b"secret", b"token", b"api")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
_HEX = re.compile("[0-9a-f]{24,}")

_GAP = re.compile(r"""([\s"'`=:,;<>()\[\]{}|]+)""")  # between tokens
_CAPITALS = re.compile("[A-Z]{2,}")
_CLASSES = re.compile("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+")
_PADDING = re.compile(r"(?:={1,2}(?![\w=]))?")  # the end of a base64 value
_NAME = re.compile("password|passwd|secret|token|api_?key")
_SHAPE = ("length", "kinds", "digits", "variety", "hex", "changes", "capitals", "run")
_OUT, _BEGIN, _IN = range(3)
_PIECE = 16  # tokens that are learned in one piece

# What redrawn secrets are made of, and the signs before and after them.
_LETTERS, _DIGITS = string.ascii_letters, string.digits
_ALPHABETS = (_LETTERS, _LETTERS + _DIGITS, string.ascii_lowercase + _DIGITS, string.ascii_uppercase + _DIGITS, "abcdef" + _DIGITS,
              _LETTERS + _DIGITS + "+/_-")
_JOINTS = "-_/."  # between the words of names
_SIGNS_BEFORE, _SIGNS_AFTER = (' = "', ': "', "=", ": ", " '", " "), ('"', '",', "'", "\n", ", ", " ")
_SEEN = 5  # a word that stands beside fewer learned tokens is no feature
_CACHED = 200_000


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the three patterns find, in order."""
    spans = []
    lowered = text.encode().lower()
    if any(name in lowered for name in _NAMES):
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


def split_tokens(text: str) -> tuple[list[str], list[str]]:
    """All tokens of a text, and what stands before the first, between them and after the last."""
    parts = _GAP.split(text)
    return parts[::2], ["", *parts[1::2], ""]


def token_ends(tokens: list[str], gaps: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every token in the text."""
    lengths = np.fromiter(map(len, tokens), "i8", len(tokens))
    ends = np.cumsum(lengths + np.fromiter(map(len, gaps), "i8", len(gaps))[:-1])
    return ends - lengths, ends


def shape(token: str) -> tuple[int, ...]:
    """Length, kinds of characters, share of digits, variety, hexadecimal or not, changes of kind,
    places with capitals side by side, and twice the characters of one kind that stand together on average."""
    size, variety, hexadecimal = min(10, len(token) // 4), min(8, len(set(token)) // 2), not token.strip("0123456789abcdef")
    if token.isalpha() and token.islower() and token.isascii():
        return size, 1, 0, variety, hexadecimal, 0, 0, min(12, 2 * len(token))
    kinds = (token.upper() != token) + 2 * (token.lower() != token) + 4 * (not token.isalnum())
    runs = len(_CLASSES.findall(token))
    return (size, kinds, 4 * sum(map(str.isdigit, token)) // max(1, len(token)), variety, hexadecimal, min(6, runs // 2),
            min(3, len(_CAPITALS.findall(token))), min(12, 2 * len(token) // max(1, runs)))


def shape_features(values: tuple[int, ...]) -> list[str]:
    size, kinds, *_, capitals, run = values
    return ["bias", *[f"{name} {value}" for name, value in zip(_SHAPE, values, strict=True)], f"length and run {size} {run}",
            f"kinds and run {kinds} {run}", f"kinds and capitals {kinds} {capitals}"]


def word_feature(token: str, side: str) -> str:
    """The feature that a token is to its neighbour; none for the names that the patterns know."""
    word = token.lower().strip(".-!?")
    if _NAME.search(word):
        return ""
    return f"word {side} {word}" if word.isalpha() and len(word) <= 16 else f"word {side} ?"


def gap_feature(gap: str, side: str) -> str:
    return f"signs {side} {''.join(gap.split())[:3] if gap else 'none'}"


def file_features(text: str, tokens: list[str]) -> list[str]:
    lines = text.count("\n") + 1
    return [f"file tokens {min(12, len(tokens).bit_length())}", f"file assigns {min(3, text.count('=') * 4 // lines)}"]


class _Scores(dict):
    """Rows of a table of scores by string, each worked out when first asked for."""

    def __init__(self, width, score):
        super().__init__()
        self.table, self.score = np.zeros((1024, width)), score

    def __missing__(self, key):
        row = len(self)
        if row == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[row] = self.score(key)
        self[key] = row
        return row

    def rows(self, keys: list[str]) -> np.ndarray:
        if len(self) > _CACHED:
            self.clear()
        found = np.fromiter(map(self.__getitem__, keys), "i8", len(keys))
        return self.table[found]


@dataclass
class SecretModel:
    """Weights of the features for each tag and of the steps between tags."""

    weights: dict[str, list[float]] = field(default_factory=dict)
    steps: list[list[float]] = field(default_factory=lambda: [[0.0] * 3 for _ in range(3)])

    def _sum(self, names: list[str]) -> list[float]:
        found = [w for n in names if (w := self.weights.get(n))]
        return [sum(w[t] for w in found) for t in range(3)]

    def tag(self, features: list[list[str]]) -> list[int]:
        """The best tags of a chain of tokens."""
        return self.best_tags(np.array([self._sum(names) for names in features]))

    def best_tags(self, scores: np.ndarray) -> list[int]:
        """The best tags of a chain from the scores of every token and tag."""
        tags = [_OUT] * len(scores)
        open_ = np.flatnonzero(~self._surely_out(scores))
        for run in np.split(open_, np.flatnonzero(np.diff(open_) > 1) + 1):
            if len(run):
                tags[run[0]:run[-1] + 1] = self._viterbi(scores[run].tolist(), run[0] > 0, run[-1] + 1 < len(scores))
        return tags

    def _surely_out(self, scores: np.ndarray) -> np.ndarray:
        """Tokens for which changing any other tag to outside makes every tagging better. A
        token after it that was inside then begins a secret."""
        steps, sure = np.array(self.steps), np.ones(len(scores), bool)
        begins = np.append(scores[1:, _BEGIN] - scores[1:, _IN], np.inf)
        for tag, earlier in ((_BEGIN, [_OUT, _BEGIN, _IN]), (_IN, [_BEGIN, _IN])):
            before = min(0, (steps[earlier, _OUT] - steps[earlier, tag]).min())
            after = min(0, (steps[_OUT, :_IN] - steps[tag, :_IN]).min())
            split = steps[_OUT, _BEGIN] - steps[tag, _IN] + min(0, (steps[_BEGIN] - steps[_IN]).min())
            sure &= scores[:, _OUT] - scores[:, tag] + before + np.minimum(after, split + begins) > 1e-9
        return sure

    def _viterbi(self, scores: list[list[float]], after_out: bool, before_out: bool) -> list[int]:
        """The best tags of a run, which may have tokens outside of secrets at its ends."""
        first = self.steps[_OUT] if after_out else [0.0, 0.0, -1e9]  # a chain cannot start inside a secret
        best, back = [b + s for b, s in zip(first, scores[0], strict=True)], []
        for score in scores[1:]:
            choice = [max(range(3), key=lambda s, t=t: best[s] + self.steps[s][t]) for t in range(3)]
            best = [best[s] + self.steps[s][t] + score[t] for t, s in enumerate(choice)]
            back.append(choice)
        if before_out:
            best = [b + self.steps[t][_OUT] for t, b in enumerate(best)]
        tag = max(range(3), key=best.__getitem__)
        tags = [tag]
        for choice in reversed(back):
            tags.append(tag := choice[tag])
        return tags[::-1]

    @cached_property
    def _tables(self) -> tuple[_Scores, _Scores]:
        """Scores that a token gives itself, the next and the one before; and a gap likewise."""
        shapes, none = {}, [0.0] * 3

        def of_token(token):
            if (key := shape(token)) not in shapes:
                shapes[key] = self._sum(shape_features(key))
            return [*shapes[key], *self.weights.get(word_feature(token, "before"), none), *self.weights.get(word_feature(token, "after"), none)]

        return (_Scores(9, of_token),
                _Scores(6, lambda gap: self._sum([gap_feature(gap, "before")]) + self._sum([gap_feature(gap, "after")])))

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Start and end of the secrets that the model finds."""
        if not text or not self.weights:
            return []
        tokens, gaps = split_tokens(text)
        own, beside = self._tables[0].rows(tokens), self._tables[1].rows(gaps)
        scores = own[:, :3] + beside[:-1, :3] + beside[1:, 3:] + self._sum(file_features(text, tokens))
        scores[1:] += own[:-1, 3:6]
        scores[:-1] += own[1:, 6:]
        tags = self.best_tags(scores)
        if not any(tags):
            return []
        out, (starts, ends) = [], token_ends(tokens, gaps)
        for i in np.flatnonzero(tags).tolist():
            if tags[i] == _BEGIN:
                out.append((int(starts[i]), int(ends[i])))
            else:
                out[-1] = (out[-1][0], int(ends[i]))
        bare = [(b - len(text[a:b].lstrip(".-")), a + len(text[a:b].rstrip(".-"))) for a, b in out]
        return [(a, _PADDING.match(text, b).end()) for a, b in bare if a < b]


def _marked_tokens(text: str, tokens: list[str], gaps: list[str]) -> np.ndarray:
    """The tag of each token as the patterns mark the text."""
    tags = np.zeros(len(tokens), "i1")
    if marked := pattern_spans(text):
        starts, ends = token_ends(tokens, gaps)
        for start, kind, end in marked:
            start = _ASSIGN.match(text, start).start(2) if kind == 0 else start  # without the name
            first, last = np.searchsorted(ends, start, "right"), np.searchsorted(starts, end)
            if not tags[first:last].any():
                tags[first:last] = _IN
                tags[first:first + 1] = _BEGIN
    return tags


def _redraw(tokens: list[str], gaps: list[str], tags: list[int], rng: random.Random) -> tuple[list[str], list[str], list[int]]:
    """The same tokens with other values for the secrets and other signs around them; where there
    is none, a name put together from the piece's words takes the place of a token."""
    words = [t for t in tokens if t.isalpha()]
    name_at = -1 if any(tags) or not words else rng.randrange(len(tokens))
    out, between, kept = [], [gaps[0]], []
    for i, (token, gap, tag) in enumerate(zip(tokens, gaps[1:], tags, strict=True)):
        if tag == _IN:
            continue
        if tag == _BEGIN:
            token = "".join(rng.choices(rng.choice(_ALPHABETS), k=rng.randint(14, 44)))
        elif i == name_at:
            parts, joint = rng.choices(words, k=rng.randint(2, 5)), rng.choice(("", *_JOINTS))
            token = joint.join(parts if joint else map(str.capitalize, parts))
        if tag == _BEGIN or i == name_at:
            between[-1], gap = rng.choice(_SIGNS_BEFORE), rng.choice(_SIGNS_AFTER)
        out.append(token)
        between.append(gap)
        kept.append(tag)
    return out, between, kept


def learned_pieces(text: str) -> list[tuple[list[str], list[int]]]:
    """What the model learns from a text: a piece with a secret, also with other values in its
    place, and a piece without, also with a name put in, as far as there are such. A piece is the
    features of each token, joined by line breaks, and its tags. Equal texts give equal pieces."""
    tokens, gaps = split_tokens(text)
    tags, file, rng = _marked_tokens(text, tokens, gaps), file_features(text, tokens), random.Random(text)

    def features(tokens, gaps, tags):
        beside = ["", *tokens, ""]
        return ["\n".join([*shape_features(shape(token)), gap_feature(gaps[i], "before"), gap_feature(gaps[i + 1], "after"),
                           word_feature(beside[i], "before") if i else "", word_feature(beside[i + 2], "after") if i + 1 < len(tokens) else "",
                           *file]) for i, token in enumerate(tokens)], tags

    starts = np.arange(0, len(tokens), _PIECE)
    secret, out = np.add.reduceat(tags, starts, dtype="i8") > 0, []
    for wanted in (True, False):
        if len(places := starts[secret == wanted]):
            at = int(rng.choice(places))
            piece = tokens[at:at + _PIECE], gaps[at:at + _PIECE + 1], tags[at:at + _PIECE].tolist()
            if piece[2][0] == _IN:
                piece[2][0] = _BEGIN
            out.append(features(*piece))
            out += [features(*_redraw(*piece, rng)) for _ in range(REDRAWN if wanted else 1)]
    return out


def fit(texts: list[str]) -> SecretModel:
    """A model from texts that the patterns mark."""
    return fit_pieces([piece for text in texts for piece in learned_pieces(text)])


def fit_pieces(pieces: list[tuple[list[str], list[int]]], rounds: int = 60, rate: float = 0.5, decay: float = 1e-4) -> SecretModel:
    """Maximum-likelihood weights by gradient ascent (AdaGrad)."""
    parts = [([token.split("\n") for token in chain], tags) for chain, tags in pieces]
    if not any(t for _, tags in parts for t in tags):
        return SecretModel()
    seen = Counter(n for chain, _ in parts for token in chain for n in token)
    names = {n: i for i, n in enumerate(sorted(n for n, k in seen.items() if n and (k >= _SEEN or not n.startswith("word "))))}
    none = len(names)  # stands for features without a weight
    width = max(len(c) for c, _ in parts)
    active = np.full((len(parts), width, len(parts[0][0][0])), none, "i4")
    gold, real = np.zeros((len(parts), width, 3)), np.zeros((len(parts), width), bool)
    for p, (chain, tags) in enumerate(parts):
        active[p, :len(chain)] = [[names.get(n, none) for n in token] for token in chain]
        gold[p, range(len(tags)), tags], real[p, :len(tags)] = 1, True
    weights, steps = np.zeros((none + 1, 3)), np.zeros((3, 3))
    steps[_OUT, _IN] = -1e3  # a secret does not start inside
    free = steps == 0
    columns = [np.ascontiguousarray(active[:, :, k].ravel()) for k in range(active.shape[2])]
    past_w, past_s = np.full_like(weights, 1e-12), np.full_like(steps, 1e-12)
    for _ in range(rounds):
        score = sum(weights[c] for c in columns).reshape(len(parts), width, 3)
        forward = [score[:, 0] + np.array([0, 0, -1e3])]
        for t in range(1, width):
            step = _log_sum(forward[-1][:, :, None] + steps, 1) + score[:, t]
            forward.append(np.where(real[:, t, None], step, forward[-1]))
        total = _log_sum(forward[-1], 1)
        backward = np.zeros((len(parts), 3))
        gradient_s, expected = np.zeros((3, 3)), np.zeros_like(score)
        for t in range(width - 1, -1, -1):
            expected[:, t] = np.exp(forward[t] + backward - total[:, None]) * real[:, t, None]
            if t:
                onward = steps + (score[:, t] + backward)[:, None, :]
                pair = np.exp(forward[t - 1][:, :, None] + onward - total[:, None, None]) * real[:, t, None, None]
                gradient_s += (gold[:, t - 1, :, None] * gold[:, t, None, :]).sum(axis=0) - pair.sum(axis=0)
                backward = np.where(real[:, t, None], _log_sum(onward, 2), backward)
        off = (gold - expected).reshape(-1, 3)
        sums = np.stack([sum(np.bincount(c, off[:, t], none + 1) for c in columns) for t in range(3)], axis=1)
        gradient_w = sums / len(parts) - decay * weights
        gradient_w[none] = 0
        gradient_s = (gradient_s / len(parts) - decay * steps) * free
        past_w, past_s = past_w + gradient_w**2, past_s + gradient_s**2
        weights, steps = weights + rate * gradient_w / np.sqrt(past_w), steps + rate * gradient_s / np.sqrt(past_s)
    return SecretModel({n: weights[i].tolist() for n, i in names.items()}, steps.tolist())


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    most = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - most).sum(axis=axis)) + most.squeeze(axis)


def learn_model(docs: DataFrame, sample: int = SAMPLE) -> SecretModel:
    """A model from about ``sample`` texts in which a pattern matches and as many others, or all
    there are, chosen by a hash of the text; copies count once."""
    texts = docs.select(whole_text().alias("text")).filter("text != ''").select(F.xxhash64("text").alias("hash"), "text")

    def mark(batches):
        for batch in slices(batches):
            marked = [bool(pattern_spans(t)) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marked, pa.bool_())], names=["hash", "marked"])

    counts = texts.mapInArrow(mark, "hash long, marked boolean").groupBy("marked").agg(F.approx_count_distinct("hash").alias("n"))
    shares = {r["marked"]: sample / max(1, r["n"]) for r in counts.collect()}  # two rows at most

    def choose(batches):
        for batch in slices(batches):
            rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            chances = ((h, (h & (1 << 52) - 1) / (1 << 52), t) for h, t in rows)
            chosen = [(h, t) for h, c, t in chances if c < most and c < shares[bool(pattern_spans(t))]]
            pieces = [[{"chain": chain, "tags": tags} for chain, tags in learned_pieces(t)] for _, t in chosen]
            yield pa.RecordBatch.from_arrays([pa.array([h for h, _ in chosen], pa.int64()), pa.array(pieces, kind)], names=["hash", "pieces"])

    kind = pa.list_(pa.struct([("chain", pa.list_(pa.string())), ("tags", pa.list_(pa.int32()))]))
    most = max(shares.values(), default=0)
    chosen = (texts.mapInArrow(choose, "hash long, pieces array<struct<chain: array<string>, tags: array<int>>>")
              .dropDuplicates(["hash"]))  # copies share one fate and could be many
    # About twice ``sample`` rows of a few dozen tokens' features each, however long the texts are.
    return fit_pieces([(p["chain"], p["tags"]) for r in chosen.sort("hash").collect() for p in r["pieces"]])


def scan_documents(docs: DataFrame, model: SecretModel) -> DataFrame:
    """``doc_id`` and the ``spans`` (kind, start, end in characters, end exclusive) of every whole
    document, by start and then kind. The model's spans are added where no pattern matches."""

    def scan(batches):
        for batch in slices(batches):
            found = []
            for text in batch.column(1).to_pylist():
                spans = pattern_spans(text)
                more = [(a, 3, b) for a, b in model.spans(text) if not any(s < b and a < e for s, _, e in spans)]
                found.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(spans + more)])
            kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(kind))], names=["doc_id", "spans"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text")).mapInArrow(scan, SCHEMA))
