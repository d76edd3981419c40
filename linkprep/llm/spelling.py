"""Spelling variants: frequent words, the words one edit away from them, and the form each stands for.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
They are found by composing finite automata: the minimised acceptor of the vocabulary,
a transducer that makes one edit, and the acceptor again. What the composition accepts
are the pairs of near words.

The composition is never built for the whole vocabulary. An edit lies in one part of a
word and leaves the letters before and after it alone, so near words share an initial
state, the one that these letters lead to. Words are grouped by it, and each group has
an automaton of its own, over the letters in between. A group that is large, or whose part
is long, is divided into the groups of the part's two halves, so no group grows with
the vocabulary.

Defined results for unusual rows: null and empty texts have no words; repeated rows count
each time; an empty table gives an empty result. Very long words are words like others.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkprep.llm.selection import normalised
from linkprep.llm.storage import stored

LETTERS = r"[a-zÀ-ÿ]+"
MIN_LENGTH, MIN_COUNT = 6, 5
# A near word is the right form of another if it is at least this many times as frequent.
FORM_RATIO = 5
# Words and letters that one automaton covers, at most.
GROUP_WORDS, PART_LETTERS = 5_000, 8

_GROUP = ["size", "begin", "end", "before", "after"]


def words_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of letters in the texts, A-Z lower-cased."""
    return docs.select("doc_id", F.explode(F.regexp_extract_all(normalised(), F.lit(LETTERS), F.lit(0))).alias("word"))


class Composition:
    """Pairs of strings that one edit turns into each other, from the automaton of all of them.

    States are shared by all prefixes after which the same suffixes are accepted.
    """

    def __init__(self):
        self.ids: dict[tuple, int] = {}
        self.states: list[tuple[bool, dict[str, int]]] = []
        self.shared: dict[tuple[int, int], list[str]] = {}

    def acceptor(self, strings: list[str], at: int = 0) -> int:
        """The initial state of the minimised acceptor of ``strings``, from letter ``at`` on."""
        following = defaultdict(list)
        for s in strings:
            if len(s) > at:
                following[s[at]].append(s)
        arcs = {letter: self.acceptor(group, at + 1) for letter, group in sorted(following.items())}
        accepts = any(len(s) == at for s in strings)
        state = self.ids.setdefault((accepts, *arcs.items()), len(self.states))
        if state == len(self.states):
            self.states.append((accepts, arcs))
        return state

    def common(self, a: int, b: int) -> list[str]:
        """The suffixes that both states accept: what may follow an edit."""
        if (a, b) not in self.shared:
            (accepts_a, arcs_a), (accepts_b, arcs_b) = self.states[a], self.states[b]
            found = [""] if accepts_a and accepts_b else []
            for letter in arcs_a.keys() & arcs_b.keys():
                found += [letter + s for s in self.common(arcs_a[letter], arcs_b[letter])]
            self.shared[a, b] = found
        return self.shared[a, b]

    def pairs(self, short: list[str], long: list[str], to_end: bool) -> Iterator[tuple[str, str]]:
        """All near pairs within ``short``, and of ``short`` with ``long``, whose strings have one letter more.

        A letter inserted into a run of equal ones counts as the last of them. One that is inserted
        after all others belongs to the next part of the word, unless the word ends here (``to_end``).
        """
        reached = {(self.acceptor(short), self.acceptor(long)): [""]}
        while reached:
            further = defaultdict(list)
            for (a, b), prefixes in reached.items():
                arcs_a, arcs_b = self.states[a][1], self.states[b][1]
                edits = [(x, y, s) for x, y in combinations(arcs_a, 2) for s in self.common(arcs_a[x], arcs_a[y])]
                edits += [
                    ("", y, s) for y, after in arcs_b.items() for s in self.common(a, after) if (s[0] != y if s else to_end)
                ]
                for x, y, s in edits:
                    for p in prefixes:
                        yield p + x + s, p + y + s
                for letter, after in arcs_a.items():
                    # Without a long string that goes on like this, its side stays in a state that accepts nothing.
                    further[after, arcs_b.get(letter, self.acceptor([]))] += [p + letter for p in prefixes]
            reached = further


def _halves(parts: DataFrame) -> DataFrame:
    """Every word once for each half of its part; the letters outside the half are what near words share."""
    middle = F.floor((F.col("begin") + F.col("end")) / 2).cast("int")
    half = F.explode(F.array(F.struct("begin", middle.alias("end")), F.struct(middle.alias("begin"), "end")))
    return (
        parts.select("word", "n", "size", half.alias("half"))
        .select("word", "n", "size", "half.*")
        .withColumn("before", F.substring("word", F.lit(1), F.col("begin")))
        .withColumn("after", F.substring("word", F.length("word") - F.col("size") + F.col("end") + 1, F.length("word")))
    )


def groups(vocabulary: DataFrame) -> DataFrame:
    """Words (``word``, ``n``) that share all letters outside a part, as groups of bounded size.

    ``size`` is the length of the shorter words of a group; the others have one letter more.
    """
    length = F.length("word")
    whole = vocabulary.select("word", "n", F.explode(F.array(length, length - 1)).alias("size"))
    parts = stored(_halves(whole.withColumns({"begin": F.lit(0), "end": F.col("size")})), "word-parts")
    found = None
    while True:
        sizes = parts.groupBy(*_GROUP).agg(F.count("*").alias("words")).where("words > 1")
        large = (F.col("words") > GROUP_WORDS) | (F.col("end") - F.col("begin") > PART_LETTERS)
        sizes = stored(sizes.withColumn("large", large & (F.col("end") - F.col("begin") > 1)), "part-sizes")
        ready = parts.join(sizes.where("not large"), _GROUP, "left_semi")
        found = ready if found is None else found.unionByName(ready)
        if sizes.where("large").isEmpty():
            return found
        parts = stored(_halves(parts.join(sizes.where("large"), _GROUP, "left_semi")), "word-parts")


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``n_near`` (its near words) and ``best``: the count ``n`` and the ``near`` word of the most frequent one."""

    def composed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for group in batch.to_pylist():
                counts = {w["part"]: (w["word"], w["n"]) for w in group["words"]}
                length = group["end"] - group["begin"]
                short, long = ([p for p in counts if len(p) == k] for k in (length, length + 1))
                near = defaultdict(list)
                for a, b in Composition().pairs(short, long, group["end"] == group["size"]):
                    near[a].append(b)
                    near[b].append(a)
                for part, others in near.items():
                    n, best = min((-counts[o][1], counts[o][0]) for o in others)
                    found.append((counts[part][0], len(others), -n, best))
            columns = zip(*found) if found else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["word", "n_near", "n", "near"])

    types = [pa.string(), pa.int64(), pa.int64(), pa.string()]
    part = F.substring("word", F.col("begin") + 1, F.col("end") - F.col("begin") + F.length("word") - F.col("size"))
    grouped = groups(vocabulary).groupBy(*_GROUP).agg(F.collect_list(F.struct("word", "n", part.alias("part"))).alias("words"))
    near = grouped.select("size", "begin", "end", "words").mapInArrow(composed, "word string, n_near long, n long, near string")
    best = F.min(F.struct((-F.col("n")).alias("n"), "near"))
    return near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.struct((-F.col("best.n")).alias("n"), "best.near").alias("best")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: the last form that is reached from each word of ``forms`` (``word``, ``form``).

    Every round doubles the number of steps taken. Forms grow more frequent by a constant factor, so rounds are few.
    """
    steps = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if steps.join(onward, "root", "left_semi").isEmpty():
            return steps
        steps = stored(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")


def variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """One row per frequent word of ``words`` (a row with ``word`` for each occurrence) with the form it stands for.

    ``form`` is its most frequent near word (ties: the smallest), if that is ``FORM_RATIO`` times as
    frequent, else null; ``root`` is where following the forms ends.
    """
    counts = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = stored(counts.where(F.col("n") >= min_count), "vocabulary")
    is_form = F.col("best.n") >= FORM_RATIO * F.col("n")
    near = vocabulary.join(near_words(vocabulary), "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, F.col("best.n")).alias("form_n"),
    )
    near = stored(near, "near-words")
    roots = _roots(near.where("form is not null"))
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
