"""Language-model scoring with a probabilistic suffix tree over words.

The tree predicts the next word from a context of variable length.  A context stays in the
tree when its next-word distribution diverges enough from that of the next shorter context
to pay for its own parameters; otherwise the shorter one stands in.  Lengths are 1, 2, 3, 4,
6, 9, 13 words and so on, each about half as long again, without an end.  Distributions
are smoothed: each takes a discount from its counts and hands the freed mass to the shorter
context, down to the add-one word frequencies at the root.

Counts cover the whole training text.  The crown of the tree, its frequent contexts, is
small enough for every task to hold: there are at most ``1 / share`` of each length however
large the corpus is, and the crown reaches as far as any context is frequent.  The branches
that leave the crown are the next longer contexts, of any words seen before them.  They grow
with the corpus, so they are spread over buckets: each token goes to the bucket of its branch
once, where the branch is counted, tested and used at the same time.  No branch is frequent,
so no bucket has a hot key.  Rare words meet their counts in the same buckets.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.llm.text import stored

END = b""
FLUSH_TOKENS = 2_500_000
PACKED_TOKENS = 1_000_000
CHANCE_STEPS = 1000  # log10 probabilities travel in thousandths
LEAST_BUCKETS = 64
BUCKET_TOKENS = 2_000_000
BASE = 0x9E3779B97F4A7C15  # of the hashes of several words
COUNTED = "key long, n long, runs binary"
PACKED = ("docs", "learnt", "lengths", "branch", "following", "chance", "rare_docs", "rare_lengths", "rare", "totals")
TOTALS = np.dtype([("at", np.int64), ("tokens", np.int64), ("base", np.float64), ("gain", np.float64)])


def words(text: bytes | None) -> list[bytes]:
    """Lower-case words of a text and one end token."""
    found = (text or b"").lower().split()
    found.append(END)
    return found


def _digest(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) - (1 << 63)


def word_counts(texts: DataFrame, named_share: float) -> DataFrame:
    """``word`` (hash), ``n`` and, for words above ``named_share`` of all tokens, their ``name``.

    Tasks count before the shuffle.  A word above the share overall is above it in some
    batch of some task, so naming it only there names every such word.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def flush() -> pa.RecordBatch:
            least = named_share * seen.total()
            columns = [pa.array([_digest(w) for w in seen], pa.int64()), pa.array(seen.values(), pa.int64()),
                       pa.array([w if n >= least else None for w, n in seen.items()], pa.binary())]
            seen.clear()
            return pa.RecordBatch.from_arrays(columns, names=["word", "n", "name"])

        held = 0
        for batch in batches:
            for text in batch["text"].cast(pa.binary()).to_pylist():
                found = words(text)
                seen.update(found)
                held += len(found)
                if held >= FLUSH_TOKENS:
                    yield flush()
                    held = 0
        yield flush()

    return (texts.select("text").mapInArrow(count, "word long, n long, name binary")
            .groupBy("word").agg(F.sum("n").alias("n"), F.max("name").alias("name")))


def _step(length: int | np.ndarray) -> int | np.ndarray:
    """How many words the next longer context of the tree has more: lengths are 1, 2, 3, 4, 6, 9, 13, 19 and so on."""
    return np.maximum(1, length // 2)


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Positions of ``wanted`` in the sorted ``keys``, -1 where absent."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


@dataclass
class Level:
    """Contexts of one length.

    A context is told by the two contexts of the level above that overlap in it: the one that
    ends where it ends and the one that starts where it starts.  ``contexts`` holds both as
    one sorted number; single words are their own numbers.
    """
    length: int
    contexts: np.ndarray
    keep: np.ndarray = field(default_factory=lambda: np.zeros(0))  # log10 of the factor on the shorter context's probability for words not listed
    following: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))  # sorted (context, next word)
    chance: np.ndarray = field(default_factory=lambda: np.zeros(0))  # log10 probability of each

    def gain(self, keys: np.ndarray, context: np.ndarray, shorter: np.ndarray, root: np.ndarray) -> np.ndarray:
        """What ``shorter``, the gain on the ``root`` after the shorter context, becomes after ``context``."""
        listed = _find(self.following, keys)
        return np.where(listed >= 0, np.append(self.chance, 0.0)[listed] - root, shorter + self.keep[context])

    def longer(self, at: np.ndarray, context: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next longer context of the tokens ``at`` that may have a frequent one, as a number of two contexts."""
        step = _step(self.length)
        known = np.full(len(place), -1)
        known[at] = context
        far = place[at] >= self.length + step
        at, context = at[far], context[far]
        before = known[at - step]
        both = before >= 0
        return at[both], context[both] * len(self.contexts) + before[both]


@dataclass
class SuffixTree:
    names: dict[bytes, int]  # common words, most frequent first
    root: np.ndarray  # log10 probability of each common word
    symbols: int  # the first so many of them form contexts; all other words count as one symbol
    tokens: int
    vocabulary: int
    common_from: float  # least count of a common word
    levels: list[Level] = field(default_factory=list)

    @property
    def rare_chance(self) -> float:
        """No word outside ``names`` is likelier than this."""
        return (self.common_from + 1) / (self.tokens + self.vocabulary + 1)

    def encoded(self, found: list[bytes]) -> np.ndarray:
        """Numbers of words; words that are not common get the number after the last."""
        get, other = self.names.get, len(self.names)
        return np.array([get(w, other) for w in found], np.int64)

    def contexts(self, codes: np.ndarray, place: np.ndarray) -> Iterator[tuple[Level, np.ndarray, np.ndarray]]:
        """For each length, the tokens after a context of the tree and that context.  ``place`` counts from the start of the text."""
        at = np.flatnonzero(place >= 1)
        state = codes[at - 1]
        at, state = at[state < self.symbols], state[state < self.symbols]
        for shorter, level in zip([None, *self.levels], self.levels):
            if shorter:
                at, keys = shorter.longer(at, state, place)
                state = _find(level.contexts, keys)
                at, state = at[state >= 0], state[state >= 0]
            yield level, at, state

    def read(self, codes: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each token: length and number of its longest context, and log10 of its probability there less that of the root."""
        root = self.root[np.minimum(codes, len(self.root) - 1)]
        gain, length, longest = np.zeros(len(codes)), np.zeros(len(codes), np.int64), np.zeros(len(codes), np.int64)
        for level, at, state in self.contexts(codes, place):
            gain[at] = level.gain(state * (self.symbols + 1) + np.minimum(codes[at], self.symbols), state, gain[at], root[at])
            length[at], longest[at] = level.length, state
        return length, longest, gain

    def chances(self, sequences: np.ndarray) -> np.ndarray:
        """log10 probability of the last word of each row after the words before it."""
        rows, width = sequences.shape
        gain = self.read(sequences.ravel(), np.tile(np.arange(width), rows))[2].reshape(rows, width)[:, -1]
        return gain + self.root[sequences[:, -1]]

    def chances_after(self, context: np.ndarray, following: np.ndarray) -> np.ndarray:
        """log10 probability of each word of ``following`` after a context of the last length."""
        path = [context]
        for level, shorter in zip(self.levels[:0:-1], self.levels[-2::-1]):
            path.append(level.contexts[path[-1]] // len(shorter.contexts))
        gain, root = np.zeros(len(following)), self.root[following]
        for level, state in zip(self.levels, reversed(path)):
            gain = level.gain(state * (self.symbols + 1) + following, state, gain, root)
        return gain + root


def _places(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2 and so on within each of the ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _encoded_chunks(columns: Iterator[pa.Array], tree: SuffixTree, texts_at_once: int = 200) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """Word numbers of some texts in a row, the number of words of each text, and the words."""
    for column in columns:
        for first in range(0, len(column), texts_at_once):
            found = [words(t) for t in column.slice(first, texts_at_once).cast(pa.binary()).to_pylist()]
            flat = list(chain.from_iterable(found))
            yield tree.encoded(flat), np.array([len(f) for f in found]), flat


def _counted(chunks: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Counts ``key`` in many chunks at once; the second array of each chunk goes out as it is, as ``runs``."""
    held, runs = [], []

    def flush() -> Iterator[pa.RecordBatch]:
        keys, n = np.unique(np.concatenate(held), return_counts=True)
        packed = np.concatenate(runs).tobytes()
        held.clear(), runs.clear()
        for columns in ([keys, n, pa.nulls(len(keys), pa.binary())], [pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), [packed]]):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary()))], names=["key", "n", "runs"])

    for keys, run in chunks:
        held.append(keys)
        runs.append(run)
        if sum(map(len, held)) >= FLUSH_TOKENS:
            yield from flush()
    if held:
        yield from flush()


def _runs(codes: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """The stretches of text that longer frequent contexts may lie in, each after a -1.

    All parts of a frequent context are frequent, so the tokens ``at``, which follow one of
    ``length`` words, have to be neighbours.
    """
    first = np.flatnonzero(np.diff(at, prepend=-9) != 1)
    size = np.diff(np.append(first, len(at)))
    start, size = at[first[size > 1]] - length - 1, size[size > 1] + length + 1
    place = _places(size)
    return np.where(place == 0, -1, codes[np.repeat(start, size) + place]).astype(np.int32)


def _count_texts(texts: DataFrame, tree: SuffixTree) -> DataFrame:
    """How often each word follows each of the longest contexts, as counts to be summed, and the runs around these."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chunks() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for codes, lengths, _ in _encoded_chunks((b["text"] for b in batches), tree):
                *_, (level, at, state) = tree.contexts(codes, _places(lengths))
                codes = np.minimum(codes, tree.symbols)
                yield state * (tree.symbols + 1) + codes[at], _runs(codes, at, level.length) if level.length > 1 else at[:0]
        return _counted(chunks())

    return texts.select("text").mapInArrow(count, COUNTED)


def _count_runs(runs: DataFrame, tree: SuffixTree) -> DataFrame:
    """How often each word follows each context of the next length."""
    tree = replace(tree, names={}, root=tree.root[:0], levels=[Level(level.length, level.contexts) for level in tree.levels])  # small to send

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chunks() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for batch in batches:
                for packed in batch["runs"]:
                    codes = np.frombuffer(packed.as_buffer(), np.int32).astype(np.int64)
                    starts = np.flatnonzero(codes < 0)
                    place = _places(np.diff(np.append(starts, len(codes)))) - 1
                    *_, (level, at, state) = tree.contexts(codes, place)
                    at, context = level.longer(at, state, place)
                    yield context * (tree.symbols + 1) + codes[at], at[:0]
        return _counted(chunks())

    return runs.mapInArrow(count, COUNTED)


def _smoothed(context: np.ndarray, n: np.ndarray, totals: np.ndarray, shorter: np.ndarray,
              discount: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distributions of contexts from the counts ``n`` of their listed continuations.

    Returns the probability of each continuation and, for each context, the factor on the
    ``shorter`` context's probability for all other words, and whether the context diverges
    from the shorter one by more than its own parameters cost.
    """
    add = lambda values: np.bincount(context, values, len(totals))
    chance = (n - discount) / totals[context]
    free = np.maximum(1 - add(chance), 1e-9) / np.maximum(1 - add(shorter), 1e-9)
    surplus = add(n * np.log(chance / shorter)) + (totals - add(n)) * np.log(free)
    return chance, free, surplus > 0.5 * np.log(np.maximum(totals, 2)) * (add(np.ones(len(n))) + 1)


def _often(counted: DataFrame, tree: SuffixTree, least_context: float, least_word: float) -> tuple[np.ndarray, ...]:
    """Frequent contexts in order and their counts; then their frequent continuations: place of the context, word, count."""
    width = tree.symbols + 1
    word = F.col("key") % width
    listed = F.when((F.col("n") >= least_word) & (word < tree.symbols), F.struct(word.alias("word"), "n"))
    found = (counted.where("key is not null").groupBy("key").agg(F.sum("n").alias("n"))
             .groupBy(F.expr(f"key div {width}").alias("context")).agg(F.sum("n").alias("total"), F.collect_list(listed).alias("listed"))
             .where(F.col("total") >= least_context).toArrow().sort_by("context").combine_chunks())
    lists = pa.concat_arrays(found["listed"].chunks) if len(found) else pa.array([], pa.list_(pa.struct([("word", pa.int64()), ("n", pa.int64())])))
    place, flat = np.repeat(np.arange(len(found)), lists.value_lengths().to_numpy()), lists.flatten()
    return found["context"].to_numpy(), found["total"].to_numpy(), place, flat.field("word").to_numpy(), flat.field("n").to_numpy()


def _grow(tree: SuffixTree, context: np.ndarray, following: np.ndarray, n: np.ndarray, totals: np.ndarray, discount: float) -> None:
    """Fills the last level from the frequent continuations of its contexts."""
    level = tree.levels[-1]
    level.keep = np.zeros(len(level.contexts))
    if not len(n):
        return
    chance, free, diverges = _smoothed(context, n.astype(float), totals, 10 ** tree.chances_after(context, following), discount)
    listed = diverges[context]
    level.keep = np.where(diverges, np.log10(free), 0.0)
    keys = context[listed] * (tree.symbols + 1) + following[listed]
    order = np.argsort(keys)
    level.following, level.chance = keys[order], np.log10(chance[listed])[order]


def fit(spark: SparkSession, texts: DataFrame, word_share: float = 1e-6, context_share: float = 1e-5,
        discount: float = 0.75) -> tuple[SuffixTree, DataFrame]:
    """Learn the crown of the tree from the column ``text``; also returns the stored counts of all words.

    ``word_share`` bounds the words and continuations that tasks hold, ``context_share`` (1e-6
    at least) the contexts of each length.  Rarer ones belong to the branches, which ``score``
    learns.  The crown grows until no longer context is frequent.  Contexts of one and two
    words are counted in the texts, longer ones in the few stretches that can hold them.
    """
    counts = stored(spark, word_counts(texts, word_share), "word-counts")
    tokens, vocabulary = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = counts.where(F.col("n") >= word_share * tokens).select("name", "n").toPandas().sort_values(["n", "name"], ascending=[False, True])
    n = common["n"].to_numpy(np.float64)
    least, least_word = max(2, context_share * tokens), max(2, word_share * tokens)
    tree = SuffixTree({bytes(w): i for i, w in enumerate(common["name"])}, np.log10((np.append(n, 0) + 1) / (tokens + vocabulary + 1)),
                      int((n >= least).sum()), tokens, vocabulary, word_share * tokens)
    contexts = np.arange(tree.symbols)
    for length in (1, 2):
        if not len(contexts):
            return tree, counts
        tree.levels.append(Level(length, contexts))
        counted = _count_texts(texts, tree)
        if length == 2:
            counted = stored(spark, counted, "continuations")
        seen, total, place, following, n = _often(counted, tree, 1, least_word)
        totals = np.zeros(len(contexts))
        totals[seen] = total
        _grow(tree, seen[place], following, n, totals, discount)
        if length == 1:
            often = (n >= least) & (following != tree.names.get(END, -1))
            contexts = np.sort(following[often] * len(contexts) + seen[place[often]])
    runs = counted.where("length(runs) > 0").select("runs")
    while True:
        contexts, totals, place, following, n = _often(_count_runs(runs, tree), tree, least, least_word)
        if not len(contexts):
            return tree, counts
        tree.levels.append(Level(int(tree.levels[-1].length + _step(tree.levels[-1].length)), contexts))
        _grow(tree, place, following, n, totals, discount)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spreads the bits of unsigned 64-bit numbers."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def _windows(digest: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A hash of the ``size`` words from ``first`` on; that of one word is its own."""
    power = np.cumprod(np.append(np.uint64(1), np.full(len(digest), BASE, np.uint64)))
    back = np.cumprod(np.append(np.uint64(1), np.full(len(digest), pow(BASE, -1, 1 << 64), np.uint64)))
    sums = np.append(np.uint64(0), np.cumsum(digest * power[:-1]))
    return (sums[first + size] - sums[first]) * back[first]


def _dealt(bucket: np.ndarray, names: tuple[str, ...], of_text: tuple[np.ndarray, ...], of_token: tuple[np.ndarray, ...]) -> Iterator[dict]:
    """One row for each bucket, as bytes: its columns ``of_text`` once a text, the number of its tokens, its columns ``of_token``."""
    order = np.argsort(bucket.astype(np.uint16 if bucket.max(initial=0) < 65536 else np.uint32), kind="stable")
    ends = np.flatnonzero(np.diff(bucket[order])) + 1
    for part in np.split(order, ends) if len(order) else []:
        first = np.flatnonzero(np.append(True, np.diff(of_text[0][part]) != 0))
        values = (*(c[part][first] for c in of_text), np.diff(np.append(first, len(part))).astype(np.uint32), *(c[part] for c in of_token))
        yield {"bucket": int(bucket[part[0]])} | {n: v.tobytes() for n, v in zip(names, values)}


def _sent_to_buckets(tree: SuffixTree, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For texts (``at``, ``learnt``, ``text``): each token packed into the bucket of its branch, each rare word into its own."""
    names = np.array([_digest(w) for w in tree.names] + [0], np.int64).view(np.uint64)
    root = np.append(tree.root[:-1], 0.0)
    greatest = np.append(tree.root[:-1], np.log10(tree.rare_chance))

    def tokens(batch: pa.RecordBatch) -> Iterator[tuple[tuple[np.ndarray, ...], ...]]:
        at, learnt, first = batch["at"].to_numpy(), batch["learnt"].to_numpy(zero_copy_only=False), 0
        for codes, lengths, flat in _encoded_chunks(iter([batch["text"]]), tree):
            texts, place = slice(first, first + len(lengths)), _places(lengths)
            first += len(lengths)
            digest, rare = names[codes], np.flatnonzero(codes == len(tree.names))
            digest[rare] = np.array([_digest(flat[i]) for i in rare.tolist()], np.int64).view(np.uint64)
            length, crown, gain = tree.read(codes, place)
            step = _step(length)
            i = np.flatnonzero(place >= length + step)
            longer = _windows(digest, i - (length + step)[i], step[i])
            branch = _mixed(_mixed((crown[i] << 32 | length[i]).astype(np.uint64)) ^ longer)
            chance = np.clip(-CHANCE_STEPS * (gain[i] + greatest[codes[i]]), 0, 65535).astype(np.uint16)
            doc, starts = np.repeat(at[texts], lengths), np.cumsum(lengths) - lengths
            totals = np.zeros(len(lengths), TOTALS)
            totals["at"], totals["tokens"] = at[texts], lengths
            totals["base"], totals["gain"] = np.add.reduceat(root[codes], starts), np.add.reduceat(gain, starts)
            yield ((doc[i], np.repeat(learnt[texts], lengths)[i], branch, digest[i].astype(np.uint32), chance), (doc[rare], digest[rare]), (totals,))

    def pack(held: list[tuple[tuple[np.ndarray, ...], ...]]) -> pa.RecordBatch:
        (at, learnt, branch, following, chance), (rare_at, rare), (totals,) = ([np.concatenate(c) for c in zip(*part)] for part in zip(*held))
        rows = [*_dealt(_bucket(branch, buckets), ("docs", "learnt", "lengths", "branch", "following", "chance"),
                        (at, learnt), (branch.astype(np.uint32), following, chance)),
                *_dealt(_bucket(rare, buckets), ("rare_docs", "rare_lengths", "rare"), (rare_at,), (rare,)),
                {"bucket": int(_bucket(_mixed(totals["at"][:1].astype(np.uint64)), buckets)[0]), "totals": totals.tobytes()}]
        return pa.RecordBatch.from_arrays([pa.array([r["bucket"] for r in rows], pa.int32()),
                                           *(pa.array([r.get(n, b"") for r in rows], pa.binary()) for n in PACKED)], names=["bucket", *PACKED])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for found in tokens(batch):
                held.append(found)
                size += len(found[0][0])
                if size >= PACKED_TOKENS:
                    yield pack(held)
                    held, size = [], 0
        if held:
            yield pack(held)

    return send


def _bucket(digest: np.ndarray, buckets: int) -> np.ndarray:
    return (digest >> np.uint64(32)) % np.uint64(buckets)


def _branch_gains(column: Callable, discount: float) -> np.ndarray:
    """Learns the branches of one bucket and returns what they add to the score of each of its texts."""
    lengths = column("lengths", np.uint32)
    pair = column("branch", np.uint32).astype(np.uint64) << np.uint64(32) | column("following", np.uint32)
    shorter = column("chance", np.uint16) / -CHANCE_STEPS
    learnt = np.flatnonzero(np.repeat(column("learnt", np.bool_), lengths))
    pairs, first, n = np.unique(pair[learnt], return_index=True, return_counts=True)
    branches, context = np.unique(pairs >> np.uint64(32), return_inverse=True)
    totals, often = np.bincount(context, n, len(branches)), n >= 2
    before = np.minimum(10 ** shorter[learnt[first[often]]], 0.999)
    chance, free, diverges = _smoothed(context[often], n[often].astype(float), totals, before, discount)
    at = _find(branches, pair >> np.uint64(32))
    at = np.where((at >= 0) & np.append(diverges, False)[at], at, -1)
    listed = _find(pairs[often], pair)
    gain = np.where(listed >= 0, np.append(np.log10(chance), 0.0)[listed] - shorter, np.append(np.log10(free), 0.0)[at])
    return np.bincount(np.repeat(np.arange(len(lengths)), lengths), np.where(at >= 0, gain, 0.0), len(lengths))


def _bucket_sums(packed: pa.Table, seen: pa.Table, size: int, discount: float) -> pa.Table:
    """What the tokens of one bucket add to each text.  ``seen`` counts its rare words, ``size`` is the divisor of all counts."""
    column = lambda name, kind: np.frombuffer(b"".join(packed[name].to_pylist()), kind)
    lengths, totals = column("rare_lengths", np.uint32), column("totals", TOTALS)
    word, n = seen["word"].to_numpy().view(np.uint64), seen["n"].to_numpy()
    order = np.argsort(word)
    known = np.append(n[order], 0)[_find(word[order], column("rare", np.uint64))]
    text = np.repeat(np.arange(len(lengths)), lengths)
    parts = [(totals["at"], totals["tokens"], 0, totals["base"], totals["gain"]),
             (column("rare_docs", np.int64), 0, np.bincount(text, known == 0, len(lengths)), np.bincount(text, np.log10((known + 1) / size), len(lengths)), 0),
             (column("docs", np.int64), 0, 0, 0, _branch_gains(column, discount))]
    at, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    sums = [np.bincount(place, np.concatenate([np.broadcast_to(p[i], len(p[0])) for p in parts]), len(at)) for i in range(1, 5)]
    return pa.table({"at": at, "tokens": sums[0].astype(np.int64), "unknown": sums[1].astype(np.int64), "base": sums[2], "gain": sums[3].astype(np.float32)})


def score(spark: SparkSession, docs: DataFrame, tree: SuffixTree, counts: DataFrame, learnt: Column | bool,
          doc_id: str = "doc_id", text: str = "text", discount: float = 0.75) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``base_score``
    (log10 probability by word frequency alone) and ``score`` (by the tree).

    ``learnt`` marks the rows that the tree was fitted to; its branches are learnt from them
    here.  A branch lists the words that follow it at least twice.  A listed word too rare for
    the tree to name keeps its share of the rare words' greatest probability as a factor.
    Null and empty texts hold the end token only.  ``docs`` is read twice, once without its
    texts, and must give its rows in one order, as stored tables do.
    """
    shared, size = spark.sparkContext.broadcast(tree), tree.tokens + tree.vocabulary + 1
    buckets = max(LEAST_BUCKETS, tree.tokens // BUCKET_TOKENS)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _sent_to_buckets(shared.value, buckets)(batches)

    rows = docs.select(F.monotonically_increasing_id().alias("at"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                       F.coalesce(F.lit(learnt), F.lit(False)).alias("learnt"))
    packed = rows.select("at", "learnt", "text").mapInArrow(send, "bucket int, " + ", ".join(f"{n} binary" for n in PACKED))
    seen = counts.where(F.col("n") < tree.common_from).select(
        (F.shiftrightunsigned("word", 32) % buckets).cast("int").alias("bucket"), "word", "n")
    sums = packed.groupBy("bucket").cogroup(seen.groupBy("bucket")).applyInArrow(
        lambda left, right: _bucket_sums(left, right, size, discount), "at long, tokens long, unknown long, base double, gain float")
    none = lambda kind: F.lit(None).cast(kind)
    named = rows.select("at", "doc_id", *(none(sums.schema[c].dataType).alias(c) for c in sums.columns[1:]))
    return (named.unionByName(sums.withColumn("doc_id", none(rows.schema["doc_id"].dataType))).groupBy("at")
            .agg(F.max("doc_id").alias("doc_id"), F.sum("tokens").alias("n_tokens"), F.sum("unknown").alias("unknown"),
                 F.sum("base").alias("base_score"), F.sum("gain").alias("gain"))
            .select("doc_id", "n_tokens", (F.col("n_tokens") - F.col("unknown")).alias("n_known"), "base_score",
                    (F.col("base_score") + F.col("gain")).alias("score")))
