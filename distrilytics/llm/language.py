"""Language identification with a linear-chain conditional random field.

Every word of a text is labelled with a language, so a text that switches
between languages is told apart from a plain one. A word's evidence comes from
its prefix and suffix, its byte bigrams and trigrams and its place in each
language's lexicon of frequent words; learned transitions say how rarely a
text switches. The forward-backward algorithm gives each word's probabilities,
and a document takes the language with the largest sum of them.

Learning uses a bounded sample (``MAX_DOCUMENTS_PER_LANGUAGE`` distinct texts
a language, none longer than ``MAX_LEARNING_BYTES``); prediction reads every
text whole. The learning sequences interleave lines of different languages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from distrilytics.llm.arrays import Texts, owner, slices
from distrilytics.llm.tables import in_batches

UNDETERMINED = "und"
MAX_DOCUMENTS_PER_LANGUAGE = 200
MAX_LEARNING_BYTES = 20_000
LEXICON_WORDS = 1_000
"""Most frequent words of each language that form its lexicon."""
_STEPS, _RATE, _LINES_A_SEQUENCE = 30, 0.3, 8
_BITS = 16
_GROUP_CHARACTERS = 30_000
"""Characters in the first lines of the sequences learned from at once."""


class Evidence:
    """Feature numbers of the words of a batch: one per byte for bigrams and
    trigrams, one per word for prefix, suffix and each lexicon."""

    def __init__(self, column: pa.Array, lexicon: np.ndarray):
        """``lexicon`` has the sorted names of the words in any lexicon."""
        texts = Texts(pc.utf8_lower(column))
        self.starts, self.ends, self.firsts = texts.words()
        data = np.concatenate([texts.data, np.full(4, 32, np.uint8)]).astype(np.uint32)
        inside = np.zeros(len(texts.data) + 1, np.int8)
        np.add.at(inside, self.starts, 1)
        np.add.at(inside, self.ends, -1)
        at = np.flatnonzero(np.cumsum(inside[:-1], dtype=np.int8))
        one, two, three = data[at], data[at + 1], data[at + 2]
        two = np.where(two <= 32, 32, two)
        three = np.where((two == 32) | (three <= 32), 32, three)
        self.first_byte = np.searchsorted(at, self.starts)
        self.bigrams = one << 8 | two
        self.trigrams = _folded(one << 16 | two << 8 | three)
        size = self.ends - self.starts
        self.prefixes = _folded(data[self.starts] << 16 | np.where(size > 1, data[self.starts + 1], 0) << 8
                                | np.where(size > 2, data[self.starts + 2], 0))
        self.suffixes = _folded(data[self.ends - 1] << 16 | np.where(size > 1, data[self.ends - 2], 0) << 8
                                | np.where(size > 2, data[self.ends - 3], 0))
        self.names = texts.names().of(self.starts, self.ends)
        if len(lexicon):
            place = np.minimum(np.searchsorted(lexicon, self.names), len(lexicon) - 1)
            self.lexicons = np.where(lexicon[place] == self.names, place + 1, 0)
        else:
            self.lexicons = np.zeros(len(self.names), np.int64)

    def scores(self, model: dict) -> np.ndarray:
        """Log evidence of each word for each language."""
        if not len(self.starts):
            return np.zeros((0, len(model["languages"])), np.float32)
        grams = model["bigrams"][self.bigrams]
        grams += model["trigrams"][self.trigrams]
        out = np.add.reduceat(grams, self.first_byte, axis=0)
        return out + model["prefixes"][self.prefixes] + model["suffixes"][self.suffixes] + model["lexicons"][self.lexicons]


def _folded(codes: np.ndarray) -> np.ndarray:
    return (codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BITS)


def forward_backward(evidence: np.ndarray, lengths: np.ndarray, transition: np.ndarray, pairs: bool = False):
    """Probabilities of each label at each position of many sequences, which
    lie one after the other; all sequences advance together, longest first.

    With ``pairs``, also the expected number of each transition."""
    n, k = evidence.shape
    order = np.argsort(-lengths, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    steps = int(lengths.max(initial=0))
    active = np.searchsorted(-lengths[order], -np.arange(steps), "left")
    bounds = np.concatenate([[0], np.cumsum(active)])
    firsts = np.concatenate([[0], np.cumsum(lengths)])
    seq = owner(firsts)
    place = bounds[np.arange(n) - firsts[:-1][seq]] + rank[seq]
    e = np.empty((n, k))
    e[place] = np.exp(np.maximum(evidence - evidence.max(1, keepdims=True), -30))
    ahead, behind = np.empty_like(e), np.ones_like(e)
    ahead[:bounds[1]] = e[:bounds[1]]
    back = transition.T.copy()
    for t in range(1, steps):
        a, b = bounds[t], bounds[t + 1]
        np.matmul(ahead[bounds[t - 1]:bounds[t - 1] + b - a], transition, out=ahead[a:b])
        ahead[a:b] *= e[a:b]
        if t % 8 == 0:
            ahead[a:b] /= ahead[a:b].sum(1, keepdims=True)
    for t in range(steps - 1, 0, -1):
        a, b = bounds[t], bounds[t + 1]
        now = behind[bounds[t - 1]:bounds[t - 1] + b - a]
        np.matmul(behind[a:b] * e[a:b], back, out=now)
        if t % 8 == 0:
            now /= now.sum(1, keepdims=True)
    both = ahead * behind
    both /= both.sum(1, keepdims=True)
    if not pairs:
        return both[place]
    later = np.arange(bounds[1] if steps else 0, n)
    step = owner(bounds)[later]
    before = later - bounds[step] + bounds[step - 1]
    moves = ahead[before][:, :, None] * transition * (e * behind)[later][:, None, :]
    moves /= moves.sum((1, 2), keepdims=True)
    return both[place], moves.sum(0)


def fit(texts: list[str], languages: list[str]) -> dict:
    """Learn the field from whole texts with one language each."""
    names = sorted(set(languages))
    k = len(names)
    number = {name: i for i, name in enumerate(names)}
    pieces = [(line, number[lang]) for text, lang in zip(texts, languages) for line in text.split("\n") if line.strip()]
    rng = np.random.default_rng(0)
    pieces = [pieces[i] for i in rng.permutation(len(pieces))]
    # Sequences are learned from in groups, so that memory is bounded by a group's features, not by the sample's.
    sizes_so_far = np.cumsum([len(line) for line, _ in pieces[::_LINES_A_SEQUENCE]] or [0])
    cuts = np.flatnonzero(np.diff(sizes_so_far // _GROUP_CHARACTERS, prepend=-1)) * _LINES_A_SEQUENCE
    groups = [pieces[a:b] for a, b in zip(cuts, [*cuts[1:], len(pieces)])]
    columns = [pa.array([line for line, _ in group], pa.string()) for group in groups]
    plain = [(words.names, np.array([label for _, label in group], np.int64)[owner(words.firsts)])
             for group, words in ((g, Evidence(c, np.zeros(0, np.uint64))) for g, c in zip(groups, columns))]
    lexicon, member = _lexicon(*map(np.concatenate, zip(*plain)), k)
    learned, counted = [], np.zeros((k, k))
    for column, (_, label) in zip(columns, plain):
        words = Evidence(column, lexicon)
        line_words = np.diff(words.firsts)
        lengths = np.add.reduceat(line_words, np.arange(0, len(line_words), _LINES_A_SEQUENCE))
        same = owner(np.concatenate([[0], np.cumsum(lengths)]))
        same = same[1:] == same[:-1]
        np.add.at(counted, (label[:-1][same], label[1:][same]), 1)
        learned.append((words, lengths, np.eye(k)[label]))

    sizes = {"bigrams": 1 << 16, "trigrams": 1 << _BITS, "prefixes": 1 << _BITS, "suffixes": 1 << _BITS}
    model = {"languages": names, "lexicon": lexicon} | {f: np.zeros((n, k), np.float32) for f, n in sizes.items()}
    in_lexicons = np.zeros((k, k))
    model["lexicons"] = np.zeros(member.shape, np.float32)
    moves = np.zeros((k, k))
    squares = {f: np.full((n, k), 1e-6) for f, n in sizes.items()} | {"lexicons": np.full((k, k), 1e-6), "moves": np.full((k, k), 1e-6)}

    def climb(name: str, weights: np.ndarray, gradient: np.ndarray) -> None:
        squares[name] += gradient ** 2
        weights += _RATE * gradient / np.sqrt(squares[name])

    for _ in range(_STEPS):
        gradients = {f: np.zeros((n, k)) for f, n in (*sizes.items(), ("lexicons", len(member)))}
        expected = np.zeros((k, k))
        for words, lengths, truth in learned:
            found, pairs = forward_backward(words.scores(model), lengths, np.exp(moves - moves.max()), pairs=True)
            expected += pairs
            miss = truth - found
            by_byte = np.diff(np.append(words.first_byte, len(words.bigrams)))
            for j in range(k):
                spread = np.repeat(miss[:, j], by_byte)
                for f, ids, values in (("bigrams", words.bigrams, spread), ("trigrams", words.trigrams, spread), ("prefixes", words.prefixes, miss[:, j]),
                                       ("suffixes", words.suffixes, miss[:, j]), ("lexicons", words.lexicons, miss[:, j])):
                    gradients[f][:, j] += np.bincount(ids, values, len(gradients[f]))
        for f in sizes:
            climb(f, model[f], gradients[f] - 0.01 * model[f])
        climb("lexicons", in_lexicons, member.T @ gradients["lexicons"] - 0.01 * in_lexicons)
        model["lexicons"][:] = member @ in_lexicons
        climb("moves", moves, counted - expected - 0.01 * moves)
    return model | {"transition": np.exp(moves - moves.max())}


def _lexicon(names: np.ndarray, label: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted names of all frequent words, and 1 for each language that often
    uses them; the first row is for words in no lexicon."""
    frequent = []
    for j in range(k):
        word, times = np.unique(names[label == j], return_counts=True)
        frequent.append(word[np.argsort(-times, kind="stable")[:LEXICON_WORDS]])
    lexicon = np.unique(np.concatenate(frequent))
    member = np.zeros((len(lexicon) + 1, k), np.float32)
    for j, words in enumerate(frequent):
        member[np.searchsorted(lexicon, words) + 1, j] = 1
    return lexicon, member


def learning_sample(labelled: DataFrame) -> tuple[list[str], list[str]]:
    """About ``MAX_DOCUMENTS_PER_LANGUAGE`` distinct texts of each language,
    chosen by a hash of the text, so every run learns from the same texts."""
    usable = labelled.filter("lang is not null and text rlike '\\\\p{L}'").filter(
        F.octet_length("text") <= MAX_LEARNING_BYTES)
    texts = usable.select("lang", F.xxhash64("text").alias("text_key")).distinct().groupBy("lang").count()
    share = {r["lang"]: MAX_DOCUMENTS_PER_LANGUAGE / r["count"] for r in texts.collect()}
    if not share:
        return [], []
    limit = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])[F.col("lang")]
    chosen = usable.filter(F.shiftrightunsigned(F.xxhash64("text"), 1) < limit * 2.0 ** 63)
    rows = sorted((r["text"], r["lang"]) for r in chosen.select("text", "lang").distinct().collect())
    return [r[0] for r in rows], [r[1] for r in rows]


def label_documents(docs: DataFrame, model: dict | None) -> DataFrame:
    """Per document: ``lang_pred``, ``score`` (its mean probability over the
    words), ``switches`` (runs of one language: its name and words) and
    ``text_key``, a hash of the text that with doc_id finds the row again.

    A text that is null or has no letter is ``und`` with score 0 and no runs;
    so is every text when there was nothing to learn from."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches):
            has_letter = batch.column("has_letter").to_numpy(zero_copy_only=False)
            best, score = np.full(batch.num_rows, -1), np.zeros(batch.num_rows)
            run_firsts, run_labels, run_words = np.zeros(batch.num_rows + 1, int), np.zeros(0, int), np.zeros(0, int)
            if model is not None:
                words = Evidence(pc.if_else(batch.column("has_letter"), batch.column("text"), ""), model["lexicon"])
                full = np.diff(words.firsts) > 0
                if full.any():
                    found = forward_backward(words.scores(model), np.diff(words.firsts)[full], model["transition"])
                    sums = np.add.reduceat(found, words.firsts[:-1][full], axis=0) / np.diff(words.firsts)[full][:, None]
                    best[full], score[full] = sums.argmax(1), sums.max(1)
                    doc, top = owner(words.firsts), found.argmax(1)
                    start = np.flatnonzero(np.append(True, (top[1:] != top[:-1]) | (doc[1:] != doc[:-1])))
                    run_labels, run_words = top[start], np.diff(np.append(start, len(top)))
                    run_firsts = np.searchsorted(doc[start], np.arange(batch.num_rows + 1))
            names = np.array([*(model["languages"] if model else []), UNDETERMINED], object)
            best[~has_letter] = -1
            runs = pa.StructArray.from_arrays([pa.array(names[run_labels], pa.string()), pa.array(run_words, pa.int64())],
                                              names=["lang", "n_words"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(names[best], pa.string()),
                 pa.array(np.where(best < 0, 0.0, np.clip(score, 0, 1))),
                 pa.ListArray.from_arrays(pa.array(run_firsts.astype(np.int32)), runs)],
                names=["doc_id", "text_key", "lang_pred", "score", "switches"])

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text",
                       has_letter.alias("has_letter")).transform(in_batches,
        label, "doc_id long, text_key long, lang_pred string, score double, switches array<struct<lang string, n_words long>>")
