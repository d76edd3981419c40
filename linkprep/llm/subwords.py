"""Subword encoding and decoding, exactly as the sentencepiece library does with a BPE vocabulary.

Texts are cut wherever no piece of the vocabulary could hold both neighbouring
characters, so a merge never crosses a cut. Each distinct segment of a batch is
encoded once: all segments lie in one flat array of symbols, and a round finds the
best-ranked pair of every segment and merges its occurrences from the left, in all
segments at once. Finished segments leave the array; the last round is the one after
which no pair is left.

Several occurrences are merged in one round only if that is what merging them one by
one gives: the round stops a segment at the first merge that makes a better pair.

Defined results for unusual rows: null and empty texts have no ids and decode to an
empty text; ids of control pieces decode to nothing; rows are independent, so repeated
rows, a null ``doc_id`` and other columns are passed through as they are.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkprep.llm.lattice_lm import vocabulary_path
from linkprep.llm.text import byte_column, pieces

SPACE = "▁"
_NO_RANK = np.iinfo(np.int32).max
# Tokens that are decoded at once, at most (a single longer row stands alone).
_TOKENS_AT_ONCE = 1 << 20

# An undecodable byte becomes one replacement character, not one for each broken sequence.
codecs.register_error("linkprep-bytewise", lambda e: ("�" * (e.end - e.start), e.end))


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``starts[i] .. starts[i] + lengths[i] - 1`` of all ``i``, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


class Subwords:
    """The merge table and the piece texts of a sentencepiece BPE vocabulary with byte fallback."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.control = np.array([model.is_control(i) for i in range(n)])
        is_byte = np.zeros(n, bool)
        is_byte[self.byte_ids] = True
        texts = {model.id_to_piece(i): i for i in range(n) if not (is_byte[i] or self.control[i] or model.is_unknown(i))}
        blanks = {len(p): i for p, i in texts.items() if not p.strip(SPACE)}
        merged = {p: i for p, i in texts.items() if len(p) > 1 and i not in blanks.values()}
        scores = {model.get_score(i) for i in merged.values()}
        worst = max((model.get_score(i) for k, i in blanks.items() if k > 1), default=-np.inf)
        if (
            len(scores) < len(merged)
            or worst >= min(scores)
            or any(SPACE * 2 in p or not set(p) <= texts.keys() for p in merged)
        ):
            raise ValueError(f"{path}: only vocabularies with distinct merge ranks, and runs of blanks merged last, are supported")

        # Runs of blanks are merged after everything else, from the left: into the longest piece, again and
        # again, and the rest as ``blank_opens[rest]`` tells by marking where pieces begin.
        longest = max(blanks)
        self.blanks = np.array([blanks.get(k, -1) for k in range(longest + 1)], np.int32)
        self.blank_opens = np.zeros((longest + 1, longest), bool)
        for rest in range(1, longest + 1):
            made = model.encode("\n" + SPACE * rest)[2:]  # what follows the first blank and the new line
            sizes = [len(model.id_to_piece(i)) for i in made]
            self.blank_opens[rest, np.cumsum([0, *sizes[:-1]])] = True
        order = sorted(merged, key=lambda p: -model.get_score(merged[p]))
        self.rank_piece = np.array([merged[p] for p in order] or [0], np.int32)
        pairs = {
            (texts[p[:k]] * n + texts[p[k:]]): rank
            for rank, p in enumerate(order)
            for k in range(1, len(p))
            if p[:k] in texts and p[k:] in texts
        }
        self.n = n
        self.pairs = np.array(sorted(pairs) or [-1], np.int64)
        self.ranks = np.array([pairs[k] for k in sorted(pairs)] or [_NO_RANK], np.int32)

        # Characters that can be merged get a class; ``joins`` tells which classes stand side by side in a piece.
        letters = sorted({c for p in merged for c in p})
        self.letter_class = np.zeros(0x110000, np.uint16)
        self.letter_class[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.letter_class[ord(" ")] = self.letter_class[ord(SPACE)]
        self.joins = np.zeros((len(letters) + 1, len(letters) + 1), bool)
        for p in merged:
            at = self.letter_class[[ord(c) for c in p]]
            self.joins[at[:-1], at[1:]] = True
        self.letter_id = np.full(0x110000, -1, np.int32)
        for p, i in texts.items():
            if len(p) == 1:
                self.letter_id[ord(p)] = i
        self.letter_id[ord(" ")] = self.letter_id[ord(SPACE)]

        said = [b"" if self.control[i] else model.id_to_piece(i).replace(SPACE, " ").encode() for i in range(n)]
        for byte, i in enumerate(self.byte_ids):
            said[i] = bytes([byte])
        said[model.unk_id()] = model.decode([model.unk_id()]).encode()
        self.bytes = np.frombuffer(b"".join(said), np.uint8)
        self.lengths = np.array([len(b) for b in said], np.int64)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.opens_blank = np.array([model.id_to_piece(i).startswith(SPACE) for i in range(n)])

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of merging each pair of symbols; the lowest goes first."""
        keys = left.astype(np.int64) * self.n + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where((self.pairs[at] == keys) & (left >= 0) & (right >= 0), self.ranks[at], _NO_RANK)

    def merge(self, symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of all segments after the last merge, and where each segment starts among them.

        ``symbols`` are the pieces of single characters; segments are not empty.
        """
        n = len(starts)
        done, done_of = [], []
        of = np.repeat(np.arange(n), np.diff(np.append(starts, len(symbols))))
        rank = np.full(len(symbols), _NO_RANK, np.int32)
        rank[:-1] = np.where(of[1:] == of[:-1], self.rank(symbols[:-1], symbols[1:]), _NO_RANK)
        while len(symbols):
            first = np.flatnonzero(np.concatenate([[True], of[1:] != of[:-1]]))
            sizes = np.diff(np.append(first, len(of)))
            best = np.repeat(np.minimum.reduceat(rank, first), sizes)
            over = best == _NO_RANK
            if over.any():
                done.append(symbols[over])
                done_of.append(of[over])
                symbols, of, rank, best = symbols[~over], of[~over], rank[~over], best[~over]
                continue
            # Of overlapping occurrences (x x x), every second one is merged, from the left.
            hits = np.flatnonzero(rank == best)
            run = np.concatenate([[True], np.diff(hits) > 1])
            hits = hits[(hits - np.maximum.accumulate(np.where(run, hits, 0))) % 2 == 0]
            made = self.rank_piece[best[hits]]
            hits, made = self._in_turn(symbols, of, best, hits, made)

            symbols[hits] = made
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            symbols, of, rank = symbols[keep], of[keep], rank[keep]
            new = hits - np.arange(len(hits))  # where the merged symbols are now
            changed = np.concatenate([new[new > 0] - 1, new])
            after = np.minimum(changed + 1, len(of) - 1)
            inside = (changed + 1 < len(of)) & (of[changed] == of[after])
            rank[changed] = np.where(inside, self.rank(symbols[changed], symbols[after]), _NO_RANK)
        symbols, of = (np.concatenate(x) if x else np.zeros(0, np.int32) for x in (done, done_of))
        order = np.argsort(of, kind="stable")
        return symbols[order], np.searchsorted(of[order], np.arange(n))

    def _in_turn(self, symbols, of, best, hits, made) -> tuple[np.ndarray, np.ndarray]:
        """The merges up to the first of each segment that makes a better pair with a neighbour.

        To its right a merge meets what stands there now, to its left what earlier merges left behind.
        """
        last = len(symbols) - 1
        right, left = np.minimum(hits + 2, last), np.maximum(hits - 1, 0)
        before = symbols[left]
        touching = np.flatnonzero(np.diff(hits) == 2) + 1
        before[touching] = made[touching - 1]
        better = (hits + 2 <= last) & (of[right] == of[hits]) & (self.rank(made, symbols[right]) < best[hits])
        better |= (hits > 0) & (of[left] == of[hits]) & (self.rank(before, made) < best[hits])
        if not better.any():
            return hits, made
        earlier = np.cumsum(better) - better  # better pairs made by merges before this one
        opens = np.concatenate([[True], of[hits[1:]] != of[hits[:-1]]])
        keep = earlier == np.maximum.accumulate(np.where(opens, earlier, 0))
        return hits[keep], made[keep]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The piece ids of each text."""
        data, rows = byte_column(texts)
        filled = np.diff(rows) > 0
        data = np.insert(data, rows[:-1][filled], ord(" "))  # every text starts with a blank
        rows = rows + np.concatenate([[0], np.cumsum(filled)])
        if not len(data):
            return pa.ListArray.from_arrays(pa.array(np.zeros(len(rows), np.int32)), pa.array([], pa.int32()))
        letters = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        at = np.flatnonzero((data & 0xC0) != 0x80)
        classes = self.letter_class[letters]
        cut = np.concatenate([[True], ~self.joins[classes[:-1], classes[1:]]])
        cut[np.searchsorted(at, rows[:-1][filled])] = True
        begins = np.append(at[cut], len(data))
        segments = pa.Array.from_buffers(pa.large_binary(), len(begins) - 1, [None, pa.py_buffer(begins), pa.py_buffer(data)])
        segments = segments.dictionary_encode()
        tokens, starts = self._segments(segments.dictionary)

        which = segments.indices.to_numpy()
        lengths = np.diff(np.append(starts, len(tokens)))[which]
        ids = tokens[_ragged(starts[which], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        offsets = ends[np.searchsorted(begins, rows)]
        ids, offsets = self._joined_blanks(ids, offsets)
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))

    def _segments(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of distinct segments, and where each segment starts among them."""
        data, rows = byte_column(segments)
        letters = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        at = np.flatnonzero((data & 0xC0) != 0x80)
        symbols = self.letter_id[letters]
        tokens, starts = self.merge(symbols.copy(), np.searchsorted(at, rows[:-1]))
        # A character without a piece stands alone in its segment and becomes its bytes.
        unknown = np.flatnonzero(tokens < 0)
        if len(unknown):
            of = np.searchsorted(starts, unknown, "right") - 1
            sizes = np.ones(len(tokens), np.int64)
            sizes[unknown] = np.diff(rows)[of]
            moved = np.concatenate([[0], np.cumsum(sizes)])
            tokens = np.repeat(tokens, sizes)
            tokens[tokens < 0] = self.byte_ids[data[_ragged(rows[of], sizes[unknown])]]
            starts = moved[starts]
        return tokens, starts

    def _joined_blanks(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the runs of single blanks that are left within each row into the longest pieces, from the left."""
        blank = ids == self.blanks[1]
        if not blank.any():
            return ids, offsets
        opens = np.concatenate([[True], blank[1:] != blank[:-1]])
        opens[offsets[:-1][offsets[:-1] < len(ids)]] = True
        starts = np.flatnonzero(opens)
        sizes = np.diff(np.append(starts, len(ids)))
        place = np.arange(len(ids)) - np.repeat(starts, sizes)
        longest = len(self.blanks) - 1
        rest = np.where(place < np.repeat(sizes - sizes % longest, sizes), longest, np.repeat(sizes % longest, sizes))
        kept = np.flatnonzero(~blank | self.blank_opens[rest, place % longest])
        widths = np.minimum(np.diff(np.append(kept, len(ids))), longest)
        return np.where(blank[kept], self.blanks[widths], ids[kept]), np.searchsorted(kept, offsets)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The text of each row of ids (row ``i`` is ``ids[offsets[i]:offsets[i + 1]]``)."""
        lengths, begins = self.lengths[ids], self.begins[ids]
        # The blank that encoding put in front is dropped from the first piece that says anything.
        spoken = np.flatnonzero(~self.control[ids])
        first = np.searchsorted(spoken, offsets[:-1])
        first = spoken[first[first < len(spoken)]]
        first = np.unique(first)
        first = first[self.opens_blank[ids[first]]]
        lengths[first] -= 1
        begins[first] += 1
        data = self.bytes[_ragged(begins, lengths)].tobytes()
        # Bytes on both sides of a control piece are no common character.
        cuts = np.union1d(offsets, np.flatnonzero(self.control[ids]))
        ends = np.concatenate([[0], np.cumsum(lengths)])[cuts]
        said = [data[a:b].decode("utf-8", "linkprep-bytewise") for a, b in zip(ends[:-1], ends[1:])]
        rows = np.searchsorted(cuts, offsets)
        return ["".join(said[a:b]) for a, b in zip(rows[:-1], rows[1:])]


def _added(df: DataFrame, column: str, kind: T.DataType) -> T.StructType:
    return T.StructType([f for f in df.schema.fields if f.name != column] + [T.StructField(column, kind)])


def encode(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The documents with ``ids``, the piece ids of ``text``, instead of the text.

    ``vocabulary`` is the path of a sentencepiece BPE file; by default the one in TOKENIZER_DIR.
    Only the Spark driver reads it.
    """
    table = docs.sparkSession.sparkContext.broadcast(Subwords(vocabulary_path(vocabulary)))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            yield batch.drop_columns(["text"]).append_column("ids", table.value.encode(batch["text"]))

    docs = docs.drop("ids").withColumn("text", F.col("text").cast("string"))
    schema = T.StructType([f for f in _added(docs, "ids", T.ArrayType(T.IntegerType())).fields if f.name != "text"])
    return docs.mapInArrow(encoded, schema)


def decode(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The rows with ``text``, what their ``ids`` say."""
    table = encoded.sparkSession.sparkContext.broadcast(Subwords(vocabulary_path(vocabulary)))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["ids"].fill_null([]) if batch["ids"].null_count else batch["ids"]
            offsets = rows.offsets.to_numpy().astype(np.int64)
            ids = rows.values.to_numpy(zero_copy_only=False)
            first = 0
            while first < batch.num_rows:
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _TOKENS_AT_ONCE, "right")) - 1)
                own = offsets[first : last + 1]
                texts = table.value.decode(ids[own[0] : own[-1]], own - own[0])
                yield batch.slice(first, last - first).append_column("text", pa.array(texts, pa.string()))
                first = last

    encoded = encoded.drop("text")
    return encoded.mapInArrow(decoded, _added(encoded, "text", T.StringType()))
