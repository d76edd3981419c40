"""Language-model scores from a subword lattice.

The model is a unigram model over the pieces of an existing subword vocabulary.
A word's probability is the sum over all ways to cut it into pieces, computed by a
forward recursion in log space, and a text's probability is the product over its
words and its end. The vocabulary's own order gives the first piece
probabilities; one round of expectation maximisation over the word counts of the
training documents adapts them to the corpus.

Each distinct word is segmented once, not each occurrence. The frequent words
(at most ``FREQUENT_WORDS``) are broadcast with their scores; the rare ones are joined.

Defined results for unusual rows: null and empty texts consist of the end alone;
an empty table gives an empty result; repeated rows and texts that share a ``doc_id``
each have a row; a document whose ``held_out`` is null is learnt from. Very long words are
segmented by themselves, in memory that grows with their length alone.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkprep.llm.selection import text_key
from linkprep.llm.storage import stored
from linkprep.llm.text import LOWER, UPPER, mixed

VOCABULARY_FILE = "piece_bpe_32k.model"
# Words that are broadcast to all tasks with their scores, at most.
FREQUENT_WORDS = 300_000
# Distinct words that a task counts before it passes the counts on.
COUNTED_WORDS = 500_000
# Smoothing of the plain word model.
PRIOR_COUNT = 0.1

_LOWER = bytes.maketrans(UPPER, LOWER)
_END = b""  # no word is empty, so this stands for the end of a text
_WORD_START = "▁"
_END_PIECE = "</s>"
# Longest word that is broadcast, and the text bytes after which a task passes its counts on.
FREQUENT_BYTES, COUNTED_BYTES = 100, 128 << 20
# Words whose lattices are held at once, and their bytes (a single longer word stands alone).
_WORDS_AT_ONCE, _BYTES_AT_ONCE = 5_000, 256 << 10


class Lattices:
    """The segmentations of many words at once.

    ``piece[i, k]`` is the piece of ``k + 1`` characters that ends at character ``i`` of
    the joined words and ``log_p[i, k]`` its log probability, minus infinity if there
    is none. A character that is no piece itself is spelt as the byte pieces of its
    UTF-8 form.
    """

    def __init__(self, words: list[bytes], model: PieceModel):
        joined = np.frombuffer((_WORD_START + _WORD_START.join(w.decode() for w in words)).encode("utf-32-le"), np.uint32)
        size = [len(w.decode()) + 1 for w in words]
        self.size = np.array(size)
        self.begin = np.cumsum(self.size) - self.size
        n = len(joined)
        place = np.arange(n) - np.repeat(self.begin, self.size)  # within the word
        self.piece = np.full((n, model.longest), -1, np.int32)
        key = np.zeros(n, np.uint64)
        for k in range(model.longest):
            at = np.flatnonzero(place >= k)
            # Hash of the last k + 1 characters, extended to the left.
            key[at] = mixed(key[at] * np.uint64(31) + joined[at - k])
            self.piece[at, k] = model.find(key[at])
        self.log_p = np.where(self.piece >= 0, model.log_p[self.piece], -np.inf)
        for i in np.flatnonzero(self.piece[:, 0] < 0):
            self.log_p[i, 0] = sum(model.log_p[model.byte_pieces[b]] for b in chr(joined[i]).encode())
        # Longest first, so that the words that reach a position are always the first ones.
        self.order = np.argsort(-self.size, kind="stable")
        self.reach = np.searchsorted(-self.size[self.order], -np.arange(1, self.size.max(initial=0) + 1), "right")

    def forward(self) -> np.ndarray:
        """Log probability of each word up to each of its positions, summed over all segmentations."""
        width = self.log_p.shape[1]
        # The positions of all words one after the other, each word behind ``width - 1`` places that nothing reaches.
        self.start = self.begin + np.arange(len(self.size)) * width + width - 1
        self.before = np.full(self.size.sum() + len(self.size) * width, -np.inf)
        self.before[self.start] = 0
        self.steps = -np.arange(width)  # column k: one step back over a piece of k + 1 characters
        for end, active in enumerate(self.reach):
            words = self.order[:active]
            at = self.start[words] + end
            paths = self.before[at[:, None] + self.steps] + self.log_p[self.begin[words] + end]
            best = paths.max(axis=1)
            self.before[at + 1] = best + np.log(np.exp(paths - best[:, None]).sum(axis=1))
        return self.before[self.start + self.size]

    def expected(self, counts: np.ndarray, n_pieces: int) -> np.ndarray:
        """How often each piece is used in ``counts`` occurrences of the words, over all segmentations."""
        self.forward()
        share = np.zeros_like(self.before)  # how often a segmentation has a cut at each position
        share[self.start + self.size] = counts
        used = np.zeros_like(self.log_p)
        for end in range(len(self.reach) - 1, -1, -1):
            words = self.order[: self.reach[end]]
            at, letter = self.start[words] + end, self.begin[words] + end
            paths = self.before[at[:, None] + self.steps] + self.log_p[letter] - self.before[at + 1, None]
            used[letter] = np.exp(paths) * share[at + 1, None]
            share[at[:, None] + self.steps] += used[letter]
        known = self.piece >= 0
        return np.bincount(self.piece[known], used[known], minlength=n_pieces)


class PieceModel:
    """Log probabilities of the pieces of a subword vocabulary."""

    def __init__(self, pieces: list[str], log_p: np.ndarray):
        self.pieces, self.log_p = pieces, log_p
        self.longest = max(map(len, pieces))
        ids = {piece: i for i, piece in enumerate(pieces)}
        self.byte_pieces = [ids[f"<0x{b:02X}>"] for b in range(256)]
        self.end = ids[_END_PIECE]
        keys = np.array([self._key(p) for p in pieces], np.uint64)
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]
        # Most strings are no pieces; a table over 22 bits of the key tells so for nearly all of them.
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.keys >> np.uint64(42)] = True

    @staticmethod
    def _key(piece: str) -> int:
        key = np.zeros(1, np.uint64)
        for character in reversed(piece):
            key = mixed(key * np.uint64(31) + np.uint64(ord(character)))
        return int(key[0])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The piece of each key, or -1."""
        found = np.full(len(keys), -1, np.int32)
        check = np.flatnonzero(self.maybe[keys >> np.uint64(42)])
        at = np.minimum(np.searchsorted(self.keys, keys[check]), len(self.keys) - 1)
        hit = self.keys[at] == keys[check]
        found[check[hit]] = self.by_key[at[hit]]
        return found

    @classmethod
    def from_vocabulary(cls, path: str) -> PieceModel:
        """The pieces of a sentencepiece file. Their scores only rank them, so probabilities follow Zipf's law."""
        vocabulary = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(vocabulary.get_piece_size()) if not vocabulary.is_unknown(i)]
        ids.sort(key=lambda i: (-vocabulary.get_score(i), i))
        weights = 1 / (np.arange(len(ids)) + 10)
        return cls([vocabulary.id_to_piece(i) for i in ids], np.log(weights / weights.sum()))

    def log_probabilities(self, words: list[bytes]) -> np.ndarray:
        """Log probability of each word; the end of a text is a piece of its own."""
        is_end = np.array([w == _END for w in words], bool)
        return np.where(is_end, self.log_p[self.end], Lattices(words, self).forward())

    def expected(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """How often each piece is used in all occurrences of the words."""
        is_end = np.array([w == _END for w in words], bool)
        used = Lattices(words, self).expected(np.where(is_end, 0, counts), len(self.pieces))
        used[self.end] += counts[is_end].sum()
        return used


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the piece vocabulary in the folder that TOKENIZER_DIR names."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("pass the path of a sentencepiece vocabulary or set TOKENIZER_DIR to its folder")
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def _tokens(text: pa.Scalar) -> list[bytes]:
    """Lower-cased words and the end of the text."""
    words = text.as_buffer().to_pybytes().translate(_LOWER).split() if text.is_valid else []
    words.append(_END)
    return words


def count_words(docs: DataFrame, held_out: Column) -> DataFrame:
    """Every token of the documents: ``word``, ``n`` in all documents and ``c`` in those not held out."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        n_bytes = 0

        def flush() -> Iterator[pa.RecordBatch]:
            for counts, trained in zip(seen, (1, 0)):
                if counts:
                    n = pa.array(list(counts.values()), pa.int64())
                    c = n if trained else pa.array([0] * len(n), pa.int64())
                    yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), n, c], ["word", "n", "c"])
                    counts.clear()

        for batch in batches:
            for text, out in zip(batch["text"], batch["held_out"].to_pylist()):
                seen[out].update(_tokens(text))
                n_bytes += len(text.as_buffer()) if text.is_valid else 0
                if len(seen[0]) + len(seen[1]) > COUNTED_WORDS or n_bytes > COUNTED_BYTES:
                    yield from flush()
                    n_bytes = 0
        yield from flush()

    rows = docs.select(F.col("text").cast("string"), held_out.alias("held_out"))
    return rows.mapInArrow(counted, "word binary, n long, c long").groupBy("word").agg(F.sum("n").alias("n"), F.sum("c").alias("c"))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["word"]).to_numpy().astype(np.int64))
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + _BYTES_AT_ONCE, "right")))
            last = min(last, first + _WORDS_AT_ONCE)
            yield batch.slice(first, last - first)
            first = last


def adapted(words: DataFrame, start: PieceModel) -> PieceModel:
    """The piece model after one round of expectation maximisation over the training counts ``c``."""
    model = words.sparkSession.sparkContext.broadcast(start)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = np.zeros(len(model.value.pieces))
        for batch in _parts(batches):
            used += model.value.expected(batch["word"].to_pylist(), batch["c"].to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(used))), pa.array(used)], ["piece", "used"])

    used = words.where("c > 0").select("word", "c").mapInArrow(expect, "piece long, used double")
    counts = np.full(len(start.pieces), PRIOR_COUNT)
    for piece, n in used.groupBy("piece").agg(F.sum("used")).collect():  # one row for each piece of the vocabulary
        counts[piece] += n
    return PieceModel(start.pieces, np.log(counts / counts.sum()))


def word_scores(words: DataFrame, pieces: PieceModel) -> DataFrame:
    """The words with ``log_p``, their log10 probability under the piece model."""
    model = words.sparkSession.sparkContext.broadcast(pieces)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            log_p = model.value.log_probabilities(batch["word"].to_pylist()) / math.log(10)
            yield batch.append_column("log_p", pa.array(log_p))

    return words.mapInArrow(scored, "word binary, n long, c long, log_p double")


def _frequent(words: DataFrame, most: int) -> DataFrame:
    """The words of at least some power of two occurrences, the lowest power that leaves at most ``most``."""
    sizes = words.groupBy(F.floor(F.log2("n")).cast("int").alias("power")).count().orderBy(F.desc("power")).collect()
    kept, lowest = 0, 62
    for power, count in sizes:  # one row for each power
        kept += count
        if kept > most:
            break
        lowest = power
    return words.where(F.col("n") >= F.lit(1 << lowest).cast("long"))


def score(docs: DataFrame, held_out: Column, vocabulary: str | None = None, frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """One row per document with its log10 probability under the lattice model, ``score``.

    Documents with ``held_out`` are scored but not learnt from. ``base_score`` is the
    score of a plain word model with ``PRIOR_COUNT`` added to each count, ``n_tokens``
    counts words and the end, ``n_known`` those that occur in the ``train_tokens``.
    """
    docs = docs.select(
        F.col("doc_id").cast("long"), text_key().alias("text_key"), F.col("text").cast("string"), F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    counted = stored(count_words(docs, F.col("held_out")), "word-counts")
    pieces = adapted(counted, PieceModel.from_vocabulary(vocabulary_path(vocabulary)))
    words = stored(word_scores(counted, pieces), "word-scores")
    totals = words.agg(F.sum("c").alias("n"), F.count_if(F.col("c") > 0).alias("v")).first()
    train_tokens = totals.n or 0
    log_total = math.log10(train_tokens + PRIOR_COUNT * (totals.v + 1))

    # At most ``frequent_words`` rows of ``FREQUENT_BYTES``.
    frequent = _frequent(words.where(F.octet_length("word") <= FREQUENT_BYTES), frequent_words).select("word", "c", "log_p").toArrow()
    known = dict(zip(frequent["word"].to_pylist(), zip(frequent["c"].to_pylist(), frequent["log_p"].to_pylist())))
    table = docs.sparkSession.sparkContext.broadcast(
        {word: (c > 0, math.log10(c + PRIOR_COUNT), log_p) for word, (c, log_p) in known.items()}
    )

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each document a row with the sums over its frequent words, and a row for each rare word.

        The first kind has the text's key after a blank as its ``word``: no word
        holds a blank, so it joins nothing and the rows spread over all tasks.
        """
        scores = table.value
        for batch in batches:
            rows: list[tuple] = []
            own = (batch[c].to_pylist() for c in ("doc_id", "text_key", "held_out"))
            for doc_id, text_of, out, text in zip(*own, batch["text"]):
                tokens = _tokens(text)
                n_known, base, log_p = 0, 0.0, 0.0
                rare: dict[bytes, int] = {}
                for token in tokens:
                    found = scores.get(token)
                    if found is None:
                        rare[token] = rare.get(token, 0) + 1
                    else:
                        n_known += found[0]
                        base += found[1]
                        log_p += found[2]
                rows.append((doc_id, text_of, out, b" %d" % text_of, len(tokens), n_known, base, log_p))
                rows.extend((doc_id, text_of, out, word, n, None, None, None) for word, n in rare.items())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["doc_id", "text_key", "held_out", "word", "tokens", "known", "base", "model"]
    types = [pa.int64(), pa.int64(), pa.bool_(), pa.binary(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
    schema = "doc_id long, text_key long, held_out boolean, word binary, tokens long, known long, base double, model double"
    rare = F.col("known").isNull()
    joined = docs.mapInArrow(looked_up, schema).join(words.select("word", "c", "log_p"), "word", "left")
    # Equal rows are summed together, so each sum is divided by their number and the row repeated.
    rows = F.count_if(~rare)
    n_tokens = F.sum(F.when(~rare, F.col("tokens")))
    known = F.sum(F.when(rare, F.when(F.col("c") > 0, F.col("tokens")).otherwise(0)).otherwise(F.col("known")))
    base = F.sum(F.when(rare, F.col("tokens") * F.log10(F.col("c") + PRIOR_COUNT)).otherwise(F.col("base"))) - n_tokens * log_total
    model = F.sum(F.when(rare, F.col("tokens") * F.col("log_p")).otherwise(F.col("model")))
    return (
        joined.groupBy("doc_id", "text_key", "held_out")
        .agg(
            (n_tokens / rows).cast("long").alias("n_tokens"),
            (known / rows).cast("long").alias("n_known"),
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            (base / rows).alias("base_score"),
            (model / rows).alias("score"),
            F.array_repeat(F.lit(1), rows.cast("int")).alias("_rows"),
        )
        .withColumn("_row", F.explode("_rows"))
        .drop("_rows", "_row", "text_key")
    )
