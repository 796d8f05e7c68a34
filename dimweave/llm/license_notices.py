"""Licence notices in texts, found with a bounded number of edits."""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimweave.llm.common import read_table, texts


class Notice(NamedTuple):
    label: str
    phrase: str  # lower-case words with one blank between
    edits: int  # insertions, deletions and substitutions allowed


# Phrases whose exact places are counted, and spellings near them.
BASE = (Notice("cc-by", "cc by", 0), Notice("gpl", "general public license", 2),
        Notice("reserved", "all rights reserved", 2))
NOTICES = BASE + (
    Notice("apache", "apache license version 2 0", 3), Notice("mit", "released under the mit license", 3),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("bsd", "redistribution and use in source and binary forms", 5),
    Notice("mpl", "mozilla public license", 2), Notice("cc-by", "creative commons attribution", 3),
    Notice("cc0", "no copyright reserved", 1), Notice("public-domain", "dedicated to the public domain", 3),
)

# Lower-cases A-Z and turns every other ASCII character but digits and letters into
# a blank; bytes of other characters stay, so they belong to words.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

PLACES = "array<struct<label: string, phrase: string, word: long, n_words: long, edits: int, found: string>>"


def seeds(notice: Notice) -> list[tuple[int, str]]:
    """``edits + 1`` parts of the phrase with their offsets.

    Edits can spoil at most ``edits`` parts, so any match holds one of them exactly.
    """
    parts, size = notice.edits + 1, len(notice.phrase)
    bounds = [size * i // parts for i in range(parts + 1)]
    return [(a, notice.phrase[a:b]) for a, b in zip(bounds, bounds[1:])]


class Searcher:
    def __init__(self, notices: Sequence[Notice]):
        self.automaton = ahocorasick.Automaton()
        held: dict[str, list] = {}
        for notice in notices:
            verify = regex.compile(rf"(?b)(?<= )(?:{regex.escape(notice.phrase, literal_spaces=True)})"
                                   rf"{{e<={notice.edits}}}(?= )")
            for offset, seed in seeds(notice):
                held.setdefault(seed, []).append((notice, verify, offset))
        for seed, uses in held.items():
            self.automaton.add_word(seed, (len(seed), uses))
        self.automaton.make_automaton()

    def search(self, text: str) -> tuple[int, list[tuple]]:
        """The number of words, and the places found: label, phrase, first word, words, edits, matched text."""
        words = text.encode().translate(_WORD_BYTES).split()
        line = f" {b' '.join(words).decode()} "
        spans = {}
        for end, (size, uses) in self.automaton.iter(line):
            for notice, verify, offset in uses:
                start = end + 1 - size - offset
                stop = start + len(notice.phrase)
                if start > 0 and line[start - 1:stop + 1] == f" {notice.phrase} ":
                    spans[notice, start] = (stop, 0)
                elif notice.edits:
                    near = max(0, start - notice.edits - 1)
                    if match := verify.search(line, near, stop + notice.edits + 1):
                        spans.setdefault((notice, match.start()), (match.end(), sum(match.fuzzy_counts)))
        found, word, at = [], 0, 1
        for (notice, start), (stop, edits) in sorted(spans.items(), key=lambda x: (x[0][1], x[0][0])):
            word, at = word + line.count(" ", at, start), start
            found.append((notice.label, notice.phrase, word, line.count(" ", start, stop) + 1, edits,
                          line[start:stop]))
        return len(words), found


@functools.lru_cache(maxsize=4)
def _searcher(notices: tuple[Notice, ...]) -> Searcher:
    return Searcher(notices)


def find_notices(docs: DataFrame, notices: Sequence[Notice] = NOTICES,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text's number of words and the ``places`` where a notice stands.

    Exact seeds locate candidates; each is then verified with at most the
    notice's number of edits.  A place names the notice, its first word (from 0),
    its number of words, its edits and the words found.  Null and empty texts
    have no words and no places; repeated rows and null ids stay as they are.
    """
    wanted = tuple(Notice(*n) for n in notices)
    kind = pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.string()), ("word", pa.int64()),
                               ("n_words", pa.int64()), ("edits", pa.int32()), ("found", pa.string())]))
    names = [f.name for f in kind.value_type]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = _searcher(wanted)
        for batch in batches:
            results = [searcher.search(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([n for n, _ in results], pa.int64()),
                 pa.array([[dict(zip(names, place)) for place in places] for _, places in results], kind)],
                names=["doc_id", "n_words", "places"])

    return texts(docs, id_col, text_col).mapInArrow(run, f"doc_id long, n_words long, places {PLACES}")


def license_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document, with the exact places of the three base phrases.

    ``score`` is the best place's share of characters that needed no edit.
    """
    base = ", ".join(f"'{n.phrase}'" for n in BASE)
    found = find_notices(read_table(spark, data_dir, "documents")).withColumn(
        "exact", F.expr(f"filter(places, p -> p.edits = 0 AND p.phrase IN ({base}))"))
    labels = "array_join(array_sort(array_distinct(transform({}, p -> p.label))), ',')"
    return found.select(
        "doc_id", "n_words", F.size("exact").cast("long").alias("n_base"),
        F.array_min("exact.word").alias("first_word"), F.array_max("exact.word").alias("last_word"),
        F.expr(labels.format("exact")).alias("base_labels"), F.expr(labels.format("places")).alias("labels"),
        F.coalesce(F.expr("array_max(transform(places, p -> greatest(0D, 1 - p.edits / length(p.phrase))))"),
                   F.lit(0.0)).alias("score"),
        "places")
