"""URL filter: explicit rules first, then a ratio of two character language models.

Two smoothed variable-order Markov models learn which character follows which
context, one from accepted and one from rejected URLs. A URL without a rule is
judged by the difference of its two log-likelihoods per character, against a
threshold calibrated on labelled URLs that the models have not seen. The models
read host, path and query; where a rule labels the URL, what the rule itself names is cut
out first, so that they learn what such URLs have in common and not the rule.

The models are classifiers fitted on at most ``MAX_TRAINING_URLS`` labelled URLs of
each class (those with the smallest hash, none longer than ``MAX_TRAINING_LENGTH``),
so they fit on the driver; every URL is scored.

Defined results for unusual rows: a null URL has an empty host and path, no rule
and is scored as an empty text (accepted unless the threshold is above zero);
when one of the two classes has no labelled URL, every URL without a rule is
accepted; repeated rows get equal verdicts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkprep.llm.text import LOWER, UPPER, byte_column, mixed, pieces

MAX_TRAINING_URLS = 20_000
MAX_TRAINING_LENGTH = 2_000
# Longest context, in bytes, that the models look at.
ORDER = 5
# One labelled URL in so many calibrates the threshold instead of training the models.
CALIBRATION_SHARE = 5

_CODES = np.random.default_rng(7).integers(1, 1 << 63, 257, np.uint64)


def _contexts(urls: pa.Array) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """For every byte of the URLs: its row, and per order the keys of its context and of context plus byte."""
    data, rows = byte_column(urls)
    lengths = np.diff(rows)
    row = np.repeat(np.arange(len(lengths)), lengths)
    # Each URL gets ORDER start marks in front, so that early bytes have full contexts.
    symbols = np.full(len(data) + ORDER * len(lengths), 256)
    place = np.arange(len(data)) + ORDER * (row + 1)
    symbols[place] = data
    codes = _CODES[symbols]
    contexts, grams = [], []
    context = np.full(len(data), 1, np.uint64)
    for order in range(ORDER + 1):
        if order:
            context = mixed(context * np.uint64(31) + codes[place - order])
        contexts.append(context)
        grams.append(mixed(context ^ (codes[place] * np.uint64(0x9E3779B97F4A7C15))))
    return row, contexts, grams


class _Counts:
    """How often each key was seen; a key that was never seen counts zero."""

    def __init__(self, keys: np.ndarray):
        self.keys, self.n = np.unique(keys, return_counts=True)

    def of(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(keys))
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.n[at], 0).astype(float)


class MarkovModel:
    """Variable-order character model with Witten-Bell smoothing.

    The probability after a context mixes the counts seen there with the
    probability after the next shorter context; the more different characters
    have followed the context, the more weight the shorter one gets.
    """

    def __init__(self, urls: pa.Array):
        _, contexts, grams = _contexts(urls)
        self.seen = [_Counts(c) for c in contexts]
        self.followed = [_Counts(g) for g in grams]
        first = [np.unique(g, return_index=True)[1] for g in grams]
        self.kinds = [_Counts(c[i]) for c, i in zip(contexts, first)]

    def log_likelihood(self, contexts: list[np.ndarray], grams: list[np.ndarray]) -> np.ndarray:
        p = np.full(len(contexts[0]), 1 / 256)
        for order in range(ORDER + 1):
            seen, kinds = self.seen[order].of(contexts[order]), self.kinds[order].of(contexts[order])
            p = np.where(seen > 0, (self.followed[order].of(grams[order]) + kinds * p) / np.maximum(seen + kinds, 1), p)
        return np.log(p)


class UrlClassifier:
    """The two models and the threshold between them."""

    def __init__(self, accepted: Sequence[str], rejected: Sequence[str]):
        good, bad = (pa.array(list(u), pa.string()) for u in (accepted, rejected))
        held_out = [np.arange(len(u)) % CALIBRATION_SHARE == CALIBRATION_SHARE - 1 for u in (good, bad)]
        self.threshold, self.models = -np.inf, None
        if len(good) and len(bad):
            self.models = [MarkovModel(u.filter(pa.array(~h))) for u, h in zip((good, bad), held_out)]
            scores = [self.score(u.filter(pa.array(h)) if h.any() else u) for u, h in zip((good, bad), held_out)]
            self.threshold = self._calibrated(*scores)

    @staticmethod
    def _calibrated(good: np.ndarray, bad: np.ndarray) -> float:
        """The threshold with the highest mean accuracy over both classes, halfway between two scores."""
        values = np.unique(np.concatenate([good, bad]))
        cuts = np.concatenate([[values[0] - 1], (values[1:] + values[:-1]) / 2, [values[-1] + 1]])
        kept = 1 - np.searchsorted(np.sort(good), cuts) / len(good)
        caught = np.searchsorted(np.sort(bad), cuts) / len(bad)
        return float(cuts[np.argmax(kept + caught)])

    def score(self, urls: pa.Array) -> np.ndarray:
        """Log-likelihood as an accepted URL minus that as a rejected one, per character."""
        if self.models is None:
            return np.zeros(len(urls))
        row, contexts, grams = _contexts(urls)
        good, bad = (m.log_likelihood(contexts, grams) for m in self.models)
        lengths = np.bincount(row, minlength=len(urls))
        return np.bincount(row, good - bad, minlength=len(urls)) / np.maximum(lengths, 1)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty when it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), UPPER.decode(), LOWER.decode())
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule (``host/path``) that covers the host or one of its parent domains and starts the path."""

    def fits(rule: str) -> Column:
        domain, slash, start = rule.partition("/")
        return ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)

    longest_first = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(*(F.when(fits(r), F.lit(r)) for r in longest_first), F.lit(None).cast("string"))


def unruled_text(url: Column, host: Column, path: Column, rule: Column) -> Column:
    """Host, path and what follows of a URL, without the domain and the start of the path that ``rule`` names."""
    domain, start = F.substring_index(rule, "/", 1), F.substring(rule, F.locate("/", rule), F.length(rule))
    rest = F.substring(url, F.locate("://", url) + F.lit(3) + F.length(host) + F.length(path), F.length(url))
    own_host = F.substring(host, F.lit(1), F.length(host) - F.coalesce(F.length(domain), F.lit(0)))
    own_path = F.substring(path, F.coalesce(F.length(start), F.lit(0)) + 1, F.length(path))
    return F.when(host == "", F.coalesce(url, F.lit(""))).otherwise(F.concat(own_host, F.lit("/"), F.ltrim(own_path, F.lit("/")), rest))


def fit(labelled: DataFrame) -> UrlClassifier:
    """A classifier from rows of ``url`` and ``accepted`` (boolean)."""
    usable = labelled.where(F.length("url") <= MAX_TRAINING_LENGTH).select("url", "accepted").distinct()
    order = F.xxhash64("url")
    sample = [
        [r.url for r in usable.where(F.col("accepted") == label).orderBy(order, "url").limit(MAX_TRAINING_URLS).collect()]
        for label in (True, False)
    ]
    return UrlClassifier(*sample)


def judge(pages: DataFrame, rules: dict[str, str], classifier: UrlClassifier | None = None) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``score`` and ``verdict``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. Without a ``classifier`` one is
    fitted on the URLs that the rules decide; a given one reads what ``unruled_text`` returns.
    """
    host, path = url_parts(F.col("url"))
    parted = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), host.alias("host"), path.alias("path"))
    parted = parted.withColumn("rule", matching_rule(F.col("host"), F.col("path"), list(rules)))
    parted = parted.withColumn("said", unruled_text(*(F.col(c) for c in ("url", "host", "path", "rule"))))
    allowed = F.col("rule").isin([r for r, verdict in rules.items() if verdict == "allow"])
    if classifier is None:
        classifier = fit(parted.where(F.col("rule").isNotNull()).select(F.col("said").alias("url"), allowed.alias("accepted")))
    model = pages.sparkSession.sparkContext.broadcast(classifier)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "said"):
            yield batch.append_column("score", pa.array(model.value.score(batch["said"]), pa.float64()))

    schema = "page_id long, url string, host string, path string, rule string, said string, score double"
    by_model = F.when(F.col("score") >= classifier.threshold, "allow").otherwise("block")
    verdict = F.when(F.col("rule").isNull(), by_model).when(allowed, "allow").otherwise("block")
    return parted.mapInArrow(scored, schema).select("page_id", "host", "path", "rule", "score", verdict.alias("verdict"))
