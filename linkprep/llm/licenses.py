"""Licence scan: notice phrases, identifier tags and the expressions behind the tags.

One Aho-Corasick automaton finds all notice phrases and the
``SPDX-License-Identifier`` tag in a single pass over a document's words. The
expression after a tag (``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``) is
parsed with the shunting-yard method and evaluated against the licences that the
caller permits.

Defined results for unusual rows: null and empty texts have no words, no labels
and score 0; a malformed expression counts as far as it can be read, and words in it that
are no licence identifiers give no label; repeated
rows get equal results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkprep.llm.text import LOWER, UPPER

# Notices whose places are counted: phrase and label.
NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Further notices that only add labels.
MORE_NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "gnu free documentation license": "gfdl",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "common development and distribution license": "cddl",
    "boost software license": "bsl",
    "artistic license": "artistic",
    "sil open font license": "ofl",
    "isc license": "isc",
    "zlib license": "zlib",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"
# Identifiers that a tag may name, in lower case; "+", "-only" and "-or-later" may follow.
IDENTIFIERS = frozenset(
    """
    0bsd afl-3.0 agpl-3.0 apache-1.1 apache-2.0 artistic-1.0 artistic-2.0 blueoak-1.0.0 bsd-2-clause bsd-3-clause
    bsd-4-clause bsl-1.0 cc0-1.0 cddl-1.0 cddl-1.1 cecill-2.1 epl-1.0 epl-2.0 eupl-1.1 eupl-1.2 gfdl-1.1 gfdl-1.2 gfdl-1.3
    gpl-1.0 gpl-2.0 gpl-3.0 isc lgpl-2.0 lgpl-2.1 lgpl-3.0 libpng mit mit-0 mpl-1.1 mpl-2.0 ms-pl ms-rl ncsa ofl-1.1
    openssl osl-3.0 php-3.01 postgresql psf-2.0 python-2.0 ruby unlicense upl-1.0 vim w3c wtfpl x11 zlib zpl-2.1
    """.split()
) | {f"cc-by{terms}-{version}" for terms in ("", "-sa", "-nc", "-nd", "-nc-sa", "-nc-nd") for version in ("1.0", "2.0", "2.5", "3.0", "4.0")}
# Common short forms and the identifiers they stand for.
SHORT_FORMS = {
    "apache": "apache-2.0",
    "apache2": "apache-2.0",
    "apache-2": "apache-2.0",
    "agplv3": "agpl-3.0",
    "agpl-3": "agpl-3.0",
    "bsd-2": "bsd-2-clause",
    "bsd-3": "bsd-3-clause",
    "cc0": "cc0-1.0",
    "gplv2": "gpl-2.0",
    "gpl-2": "gpl-2.0",
    "gplv3": "gpl-3.0",
    "gpl-3": "gpl-3.0",
    "lgplv2.1": "lgpl-2.1",
    "lgplv3": "lgpl-3.0",
    "lgpl-3": "lgpl-3.0",
    "mplv2": "mpl-2.0",
    "mpl-2": "mpl-2.0",
}
# Licences that training data may carry, as labels and as lower-case identifiers.
PERMITTED = frozenset({"apache-2.0", "bsd-2-clause", "bsd-3-clause", "cc0-1.0", "cc-by-4.0", "isc", "mit", "unlicense"})

# Words consist of 0-9, a-z and every character beyond ASCII; all else separates them.
_WORD_BYTES = bytes.maketrans(
    UPPER + bytes(b for b in range(128) if not chr(b).isalnum()),
    LOWER + b" " * sum(not chr(b).isalnum() for b in range(128)),
)
_TAGGED = re.compile(r"spdx-license-identifier:[ \t]*([a-z0-9.+() \t-]*)")
_TOKENS = re.compile(r"[()]|[a-z0-9.+-]+")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_OPERAND = re.compile(r"(.*?)(\+|-only|-or-later)?[.-]*")


def identifier(operand: str) -> str | None:
    """The licence identifier that an operand names, short forms written out, or None for any other word.

    >>> [identifier(x) for x in ("mit", "gplv2+", "licenseref-acme", "see")]
    ['mit', 'gpl-2.0+', 'licenseref-acme', None]
    """
    name, later = _OPERAND.fullmatch(operand).groups("")
    name = SHORT_FORMS.get(name, name)
    return name + later if name in IDENTIFIERS or name.startswith("licenseref-") else None


def to_postfix(expression: str) -> list[str]:
    """The licence expression in postfix order; reading stops where the expression ends or breaks off.

    >>> to_postfix("mit or gpl-2.0 with classpath-exception-2.0 and isc")
    ['mit', 'gpl-2.0', 'classpath-exception-2.0', 'with', 'isc', 'and', 'or']
    """
    output: list[str] = []
    waiting: list[str] = []
    operand_next = True
    for token in _TOKENS.findall(expression.lower()):
        if token == "(":
            if not operand_next:
                break
            waiting.append(token)
        elif token == ")":
            if operand_next or "(" not in waiting:
                break
            while (top := waiting.pop()) != "(":
                output.append(top)
        elif token in _PRECEDENCE:
            if operand_next:
                break
            while waiting and waiting[-1] != "(" and _PRECEDENCE[waiting[-1]] >= _PRECEDENCE[token]:
                output.append(waiting.pop())
            waiting.append(token)
            operand_next = True
        else:
            if not operand_next:
                break
            output.append(token)
            operand_next = False
    if operand_next:  # an operator at the end has no right side
        while waiting and waiting[-1] == "(":
            waiting.pop()
        if waiting:
            waiting.pop()
    return output + [t for t in reversed(waiting) if t != "("]


def evaluate(postfix: list[str], permitted: frozenset[str]) -> tuple[set[str], bool]:
    """The licences an expression names, and whether the permitted ones satisfy it.

    A word that is no licence identifier names nothing and is not permitted. ``or``
    needs one side, ``and`` both. An exception (``with``) only adds freedoms,
    so the licence before it decides.
    """
    values: list[tuple[set[str], bool]] = []
    for token in postfix:
        if token not in _PRECEDENCE:
            named = identifier(token)
            values.append(({named} if named else set(), (named or "").removesuffix("+") in permitted))
            continue
        (right, right_ok), (left, left_ok) = values.pop(), values.pop()
        if token == "with":
            values.append((left, left_ok))
        else:
            values.append((left | right, (left_ok or right_ok) if token == "or" else (left_ok and right_ok)))
    return values[0] if values else (set(), False)


def _automaton(phrases: Mapping[str, tuple[str, bool]]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, (label, counted) in phrases.items():
        # Latin-1 gives one character per byte, as in the scanned text.
        found.add_word(f" {phrase.encode().decode('latin-1')} ", (len(phrase.encode()) + 1, label, counted))
    found.make_automaton()
    return found


def scan(docs: DataFrame, notices: Mapping[str, str] = NOTICES, permitted: frozenset[str] = PERMITTED) -> DataFrame:
    """One row per document with its words, the places of the ``notices`` and all licence labels.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` concern the
    ``notices``; ``labels`` adds further notices and tagged identifiers.
    ``permitted`` tells whether the permitted licences satisfy every tagged
    expression (null without one), and ``score`` is ``1 - 2**-n`` for ``n`` finds.
    """

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = {p: (label, False) for p, label in MORE_NOTICES.items()} | {TAG: ("", False)}
        automaton = _automaton(phrases | {p: (label, True) for p, label in notices.items()})
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                raw = text.as_buffer().to_pybytes() if text.is_valid else b""
                words = raw.translate(_WORD_BYTES).split()
                spaced = f" {b' '.join(words).decode('latin-1')} "
                starts, base, labels, finds, allowed = [], set(), set(), 0, None
                for end, (length, label, counted) in automaton.iter(spaced):
                    finds += 1
                    if counted:
                        starts.append(end - length)
                        base.add(label)
                    elif label:
                        labels.add(label)
                    elif allowed is None:
                        for expression in _TAGGED.findall(raw.decode("utf-8", "replace").lower()):
                            named, ok = evaluate(to_postfix(expression), permitted)
                            labels |= named
                            allowed = ok and allowed is not False
                first, last = (spaced.count(" ", 1, f(starts) + 1) for f in (min, max)) if starts else (None, None)
                joined = [",".join(sorted(x)) for x in (base, base | labels)]
                rows.append((doc_id, len(words), len(starts), first, last, *joined, allowed, 1 - 2.0**-finds))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "permitted", "score"]
    types = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.bool_(), pa.float64()]
    schema = (
        "doc_id long, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, permitted boolean, score double"
    )
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scanned, schema)
