"""Log-probabilities of texts under a smoothed word model, as a weighted backoff automaton.

States are the root, one per word, and one per pair of words that was followed by the same
word ``LEAST_SEEN`` times or more.  A state has arcs for words seen after it, weighted with
their discounted chance, and a failure arc to the state of one word less, weighted with what
the discount and rare words set free; the root has an arc for every word and one for words
it does not know.  A text is scored by one walk from left to right that adds up log weights:
each token starts from the longest state that the words before it have.

The model grows with the corpus and is never held in one place.  Documents are read once, into
blocks of bounded size that are stored as numbers of their own words.  Each block sends its
distinct words, pairs and runs of three, with counts, to shards that own ranges of them, and
gets back totals for just those.  Runs are sent only if both of their pairs are frequent
enough for them to be.  So each block walks its texts over the part of the automaton that
they can reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.ids import id_column, known_id
from tripmart.llm.packed import pack, unpack
from tripmart.session import checkpoint_root

BLOCK_BYTES = 24_000_000
LEAST_SEEN = 2
END = xxhash.xxh3_64_intdigest(b"")  # words are never empty
_HALF, _LOW = np.uint64(32), np.uint64(16)
BLOCK = "block long, words binary, tokens binary, sizes binary, ids binary, learn binary"
SENT = "kind string, shard long, block long, keys binary, counts binary, extra binary"


def _words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, an end after each text, and the number of tokens per text."""
    rows = []
    for text in texts:
        words = text.encode().lower().split()
        words.append(b"")
        rows.append(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))
    return np.concatenate(rows), np.fromiter(map(len, rows), np.int64, len(rows))


def _store_block(number: int, ids: list[int], texts: list[str], learn: list[bool]) -> pd.DataFrame:
    """A block's texts as places in the list of its words, the most frequent first."""
    tokens, sizes = _words(texts)
    words, places, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(order), "<u4")
    rank[order] = np.arange(len(order))
    packed = (pack(words[order]), pack(rank[places], False), pack(sizes), pack(np.array(ids, "<i8")), pack(np.array(learn, np.uint8)))
    return pd.DataFrame([(number, *packed)], columns=[c.split()[0] for c in BLOCK.split(", ")])


def _blocks(texts: DataFrame) -> DataFrame:
    """Blocks of about ``BLOCK_BYTES`` of neighbouring texts; a longer text is a block of its own."""
    least = BLOCK_BYTES

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        number, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for row in zip(batch.doc_id.tolist(), batch.text.tolist(), batch.learn.tolist()):
                held.append(row)
                size += len(row[1]) + 1
                if size >= least:
                    yield _store_block(number, *zip(*held))
                    number, held, size = number + 1, [], 0
        if held:
            yield _store_block(number, *zip(*held))

    return texts.mapInPandas(gather, BLOCK)


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """A key per token for (word before, word): its low half tells the word before.

    The first word of a text follows an end, as the last token of a text is one.
    """
    before = np.concatenate([[np.uint64(END)], tokens[:-1]])
    mixed = before * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= tokens
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed >>= _HALF
    mixed <<= _HALF
    before >>= _HALF
    mixed |= before
    return mixed


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the place of each key among them, in half the room of ``np.unique``."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    keys = keys[first]
    number = np.cumsum(first, dtype=np.uint32)
    number -= np.uint32(1)
    places = np.empty(len(order), np.uint32)
    places[order] = number
    return keys, places


def _by_shard(
    kind: str, block: int, bits: int, keys: np.ndarray, counts: np.ndarray, extra: np.ndarray | None = None
) -> Iterator[tuple]:
    """Rows that take sorted keys, and what belongs to them, to the shards owning their ranges."""
    shard = (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)
    borders = np.concatenate([[0], np.flatnonzero(np.diff(shard)) + 1, [len(keys)]])
    for a, b in zip(borders, borders[1:]):
        if a < b:
            yield kind, int(shard[a]), block, pack(keys[a:b]), pack(counts[a:b].astype("<i8"), False), None if extra is None else pack(extra[a:b], False)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["kind", "shard", "block", "keys", "counts", "extra"])


def _count_block(block, kind: str, bits: int) -> pd.DataFrame:
    """Distinct words or pairs of a block, counted over the texts to learn from."""
    tokens = unpack(block.words, np.uint64)[unpack(block.tokens, "<u4", False)]
    learn = np.repeat(unpack(block.learn, np.uint8).astype(bool), unpack(block.sizes, "<i8"))
    keys = _pairs(tokens) if kind == "pair" else tokens
    order = np.argsort(keys)
    keys, used = keys[order], learn[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return _frame(list(_by_shard(kind, block.block, bits, keys[first], np.add.reduceat(used.astype(np.int64), first))))


def _totals(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct keys of a shard, their totals, and for each row where its keys are."""
    held = [unpack(k, np.uint64) for k in rows["keys"]]
    keys, at = np.unique(np.concatenate(held), return_inverse=True)
    totals = np.zeros(len(keys), np.int64)
    np.add.at(totals, at, np.concatenate([unpack(c, "<i8", False) for c in rows["counts"]]))
    return keys, totals, np.split(at, np.cumsum([len(k) for k in held])[:-1])


def _total_pairs(rows: pd.DataFrame, bits: int) -> pd.DataFrame:
    """Totals of pairs for each block, and how many different words follow each word here."""
    keys, totals, places = _totals(rows)
    out = [("pair", s, b, None, pack(totals[at], False), None) for s, b, at in zip(rows.shard, rows.block, places)]
    before, follow = np.unique(keys[totals > 0] << _HALF, return_counts=True)
    out += _by_shard("follow", -1, bits, before, follow)
    seen_once_twice = np.array([(totals == 1).sum(), (totals == 2).sum()], "<i8")
    return _frame([*out, ("pair_sum", rows.shard.iloc[0], -1, None, pack(seen_once_twice, False), None)])


def _total_words(rows: pd.DataFrame) -> pd.DataFrame:
    """Totals of words and the number of different words after them, for each block."""
    words, follow = rows[rows.kind == "word"], rows[rows.kind == "follow"]
    keys, totals, places = _totals(words)
    after = np.zeros(len(keys), np.int64)
    if len(follow):
        before, counts, _ = _totals(follow)
        at = np.minimum(np.searchsorted(before, keys >> _HALF << _HALF), len(before) - 1)
        after = np.where(before[at] == keys >> _HALF << _HALF, counts[at], 0)
    out = [
        ("word", s, b, None, pack(totals[at], False), pack(after[at], False))
        for s, b, at in zip(words.shard, words.block, places)
    ]
    sums = np.array([totals.sum(), (totals > 0).sum()], "<i8")
    return _frame([*out, ("word_sum", rows.shard.iloc[0], -1, None, pack(sums, False), None)])


class _Runs:
    """The tokens of a block that follow a frequent pair in their text, and what they add to it."""

    def __init__(self, words: np.ndarray, places: np.ndarray, pairs: np.ndarray, pair_at: np.ndarray, pair_count: np.ndarray):
        frequent = (pair_count >= LEAST_SEEN)[pair_at]
        self.tokens = np.flatnonzero(frequent[:-1] & (words != END)[places[:-1]]).astype(np.uint32)
        keys = pair_at[self.tokens].astype(np.uint64)
        keys <<= _HALF
        self.tokens += np.uint32(1)
        # A word that cannot be an arc only asks for the state: it is 0.
        keys |= np.where(frequent[self.tokens], places[self.tokens] + np.uint32(1), np.uint32(0))
        keys, self.at = _distinct(keys)
        self.pair, self.place = (keys >> _HALF).astype(np.uint32), keys.astype(np.uint32)
        # 48 bits of a pair's key name its state.
        self.state = pairs[self.pair] >> _LOW << _LOW


def _totals_of(sent: pd.DataFrame, kind: str, column: str = "counts") -> np.ndarray:
    """What the shards sent back to a block, in the order of its keys."""
    rows = sent[sent.kind == kind].sort_values("shard")
    return np.concatenate([np.zeros(0, "<i8"), *(unpack(c, "<i8", False) for c in rows[column])])


def _count_runs(block, pairs_sent: pd.DataFrame, bits: int) -> pd.DataFrame:
    """Distinct runs of three words that may be frequent: keys are pairs, extras the words after them."""
    words, places = unpack(block.words, np.uint64), unpack(block.tokens, "<u4", False)
    learn = np.repeat(unpack(block.learn, np.uint8), unpack(block.sizes, "<i8"))
    pairs, pair_at = _distinct(_pairs(words[places]))
    runs = _Runs(words, places, pairs, pair_at, _totals_of(pairs_sent, "pair"))
    counts = np.bincount(runs.at, learn[runs.tokens], len(runs.pair))
    # Half a hash tells the words after one pair apart.
    after = np.where(runs.place > 0, np.maximum(words >> _HALF, 1)[runs.place.astype(np.int64) - 1], 0).astype("<u4")
    return _frame(list(_by_shard("run", block.block, bits, runs.state, counts, after)))


def _total_runs(rows: pd.DataFrame) -> pd.DataFrame:
    """Totals of runs for each block, and for each of its pairs the sum and number of frequent runs."""
    held = [unpack(k, np.uint64) for k in rows["keys"]]
    ends = np.cumsum([len(k) for k in held])[:-1]
    keys = np.concatenate(held)
    del held
    pairs, pair_at = _distinct(keys)
    keys = pair_at.astype(np.uint64)
    keys <<= _HALF
    keys |= np.concatenate([unpack(e, "<u4", False) for e in rows["extra"]])
    runs, run_at = _distinct(keys)
    del keys
    totals = np.bincount(run_at, np.concatenate([unpack(c, "<i8", False) for c in rows["counts"]]), len(runs)).astype("<i8")
    totals[(totals < LEAST_SEEN) | (runs & np.uint64(2**32 - 1) == 0)] = 0
    owner = (runs >> _HALF).astype(np.int64)
    sums = np.bincount(owner, totals, len(pairs)).astype("<i8")
    arcs = np.bincount(owner, totals > 0, len(pairs)).astype("<i8")
    out = []
    for shard, block, runs_here, pairs_here in zip(rows.shard, rows.block, np.split(run_at, ends), np.split(pair_at, ends)):
        states = pairs_here[np.append(True, np.diff(pairs_here) > 0)]
        out += [
            ("run", shard, block, None, pack(totals[runs_here], False), None),
            ("state", shard, block, None, pack(sums[states], False), pack(arcs[states], False)),
        ]
    return _frame(out)


@dataclass(frozen=True)
class Corpus:
    """What all blocks share: tokens and distinct words learned from, and the pair discount."""

    tokens: int
    words: int
    discount: float


class BackoffAutomaton:
    """Arcs and failure arcs that the texts of one block can reach."""

    def __init__(self, corpus: Corpus, words: np.ndarray, sent: pd.DataFrame):
        self.corpus, self.words, self.sent = corpus, words, sent
        order = np.argsort(words)
        self.count, follow = np.zeros((2, len(words)), np.int64)
        self.count[order], follow[order] = _totals_of(sent, "word"), _totals_of(sent, "word", "extra")
        self.root = (self.count + 0.5) / (corpus.tokens + 0.5 * (corpus.words + 1))
        left = corpus.discount * follow / np.maximum(self.count, 1)
        self.failure = np.where(self.count > 0, np.minimum(left, 1.0), 1.0)

    def walk(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(whether learned, root log weight, log weight of the path taken) for each token.

        An arc's weight holds what its failure arc would reach too; without an arc only that is left.
        A block has millions of tokens, so what is needed once a token is made last and changed in place.
        """
        discount = self.corpus.discount
        pair_count = _totals_of(self.sent, "pair")
        pairs, pair_at = _distinct(_pairs(self.words[places]))
        tokens, run_at, arc, failure = self._runs(places, pairs, pair_at, pair_count)
        del pairs

        state = np.concatenate([np.flatnonzero(self.words == END).astype(np.uint32), places[:-1]])
        path = np.maximum(pair_count - discount, 0)[pair_at]
        del pair_at, pair_count
        path /= np.maximum(self.count, 1)[state]
        root = self.root[places]
        path += self.failure[state] * root
        del state

        longer = path[tokens]
        longer *= failure[run_at]
        longer += arc[run_at]
        path[tokens] = longer
        return (self.count > 0)[places], np.log10(root, out=root), np.log10(path, out=path)

    def _runs(self, places: np.ndarray, pairs: np.ndarray, pair_at: np.ndarray, pair_count: np.ndarray) -> tuple[np.ndarray, ...]:
        """Tokens after a frequent pair, their places among distinct runs, and each run's arc and failure weight."""
        discount, runs = self.corpus.discount, _Runs(self.words, places, pairs, pair_at, pair_count)
        seen = pair_count[runs.pair]
        state = np.cumsum(np.append(False, np.diff(runs.state) > 0)[: len(seen)], dtype=np.uint32)
        kept = _totals_of(self.sent, "state") - discount * _totals_of(self.sent, "state", "extra")
        arc = np.maximum(_totals_of(self.sent, "run") - discount, 0)
        arc /= seen
        return runs.tokens, runs.at, arc, 1 - kept[state] / seen


SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _score_block(block, sent: pd.DataFrame, corpus: Corpus) -> pd.DataFrame:
    sizes = unpack(block.sizes, "<i8")
    automaton = BackoffAutomaton(corpus, unpack(block.words, np.uint64), sent)
    starts = np.cumsum(sizes) - sizes
    known, root, path = automaton.walk(unpack(block.tokens, "<u4", False))
    return pd.DataFrame({
        "doc_id": id_column(unpack(block.ids, "<i8")), "held_out": unpack(block.learn, np.uint8) == 0, "n_tokens": sizes,
        "n_known": np.add.reduceat(known, starts, dtype=np.int64), "train_tokens": corpus.tokens,
        "base_score": np.add.reduceat(root, starts), "score": np.add.reduceat(path, starts),
    })


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text), learning from rows where ``learn`` holds.

    Returns doc_id, held_out, n_tokens (words and an end), n_known (tokens learned),
    train_tokens, base_score (root arcs alone) and score, both log10.  A-Z is folded and
    words end at ASCII white space.  NULL texts are empty and NULL conditions false;
    repeated rows are learned and scored like any other.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select(
        known_id(),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        F.coalesce(learn, F.lit(False)).alias("learn"),
    )
    size = texts.agg(F.sum(F.octet_length("text") + 1)).collect()[0][0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    bits = int(blocks - 1).bit_length()
    stored = _blocks(texts).checkpoint()

    def counted(kind: str) -> DataFrame:
        return stored.mapInPandas(
            lambda batches: (_count_block(block, kind, bits) for batch in batches for block in batch.itertuples(index=False)), SENT
        )

    # Pairs come first, as they tell how many different words follow each word.
    pairs = counted("pair").groupBy("shard").applyInPandas(lambda rows: _total_pairs(rows, bits), SENT).checkpoint()
    words = (
        counted("word")
        .unionByName(pairs.filter("kind = 'follow'"))
        .groupBy("shard")
        .applyInPandas(_total_words, SENT)
        .checkpoint()
    )
    pairs_sent = pairs.filter("kind = 'pair'")
    runs = (
        stored.groupBy("block")
        .cogroup(pairs_sent.groupBy("block"))
        .applyInPandas(lambda blocks, totals: _count_runs(next(blocks.itertuples(index=False)), totals, bits), SENT)
        .groupBy("shard")
        .applyInPandas(_total_runs, SENT)
    )
    sent = pairs_sent.unionByName(words.filter("kind = 'word'")).unionByName(runs)

    def sums(table: DataFrame, kind: str) -> tuple[int, int]:
        found = table.filter(F.col("kind") == kind).select("counts").mapInPandas(
            lambda batches: (pd.DataFrame([unpack(c, "<i8", False) for c in b.counts], columns=["a", "b"]) for b in batches),
            "a long, b long",
        )
        row = found.agg(F.sum("a"), F.sum("b")).collect()[0]
        return row[0] or 0, row[1] or 0

    once, twice = sums(pairs, "pair_sum")
    corpus = Corpus(*sums(words, "word_sum"), discount=once / (once + 2 * twice) if once and twice else 0.75)
    return stored.groupBy("block").cogroup(sent.groupBy("block")).applyInPandas(
        lambda blocks, totals: _score_block(next(blocks.itertuples(index=False)), totals, corpus), SCORES
    )
