"""Mining collocations: phrases whose words occur together more often than apart.

Phrase counts come from suffix trees cut off at ``LONGEST`` words. Every word of
a text begins a suffix, and equal suffixes are counted where they are read. The
counts are grouped by prefix so that a group fits the memory of a task: rare
first words share a group, and a prefix too frequent for one is divided at its
next word. A task builds the subtrees of one group after the other, and the
occurrences of a phrase are the total of the leaves under it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.llm.shingles import PIECE, mixed, word_hashes
from ridepulse.llm.stored import stored

LONGEST, LEAST = 4, 30
# A phrase is dropped if a longer one has at least this percentage of its occurrences.
COVERED = 80
TOP = 2000
UNKNOWN = "und"

# Bytes of text whose suffixes are counted together.
TEXT = 1 << 20
# Suffixes, about, of a group and of all groups that a task takes.
GROUP, TASK = 500_000, 8_000_000
# A prefix with more than twice this share of all suffixes is divided.
SHARE = 1 / (1 << 14)

_BREAKS = b".,;:!?\n\v\f\r"
_IS_BREAK = np.isin(np.arange(256), list(_BREAKS))
_IS_GAP = _IS_BREAK | np.isin(np.arange(256), list(b" \t"))
_FACTOR = np.uint64(0xD6E8FEB86659FD93)

_END = re.compile(rb"[ \t" + _BREAKS + rb"]")
_NEXT_WORDS = re.compile(rb"(?:[^ \t" + _BREAKS + rb"]*[ \t" + _BREAKS + rb"]+){%d}" % LONGEST)


def _strings(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The stretches of ``letters`` from ``starts`` to ``ends`` as an array of strings."""
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters[places]))


class _Suffixes:
    """The suffixes that begin before ``limit`` in texts joined by line feeds.

    ``keys[d]`` identifies the language and first d + 1 words of each; it is
    final from ``depth``, the number of its words, on. ``owner`` tells the text.
    """

    def __init__(self, texts: list[bytes], langs: list[str], limit: int | None) -> None:
        letters = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        gap = _IS_GAP[letters]
        # One space after each word remains of what is between words.
        kept = ~gap | np.concatenate(([False], ~gap[:-1]))
        self.letters = np.where(gap, np.uint8(32), letters)[kept]
        starts, hashes = word_hashes(self.letters.tobytes())
        places = np.flatnonzero(kept)[starts]
        piece = np.cumsum(_IS_BREAK[letters])[places]
        count = len(starts) if limit is None else int(np.searchsorted(places, limit))
        self.starts, self.ends = starts, np.append(starts[1:], len(self.letters)) - 1
        self.owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), places[:count], side="right")
        names = {lang: int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in set(langs)}
        key = np.array([names[lang] for lang in langs], np.uint64)[self.owner]
        self.depth, self.keys = np.zeros(count, np.int64), []
        for i in range(LONGEST):
            own = np.flatnonzero(piece[i : count + i] == piece[: max(min(count, len(piece) - i), 0)])
            key = key.copy()
            key[own] = mixed(key[own] * _FACTOR + hashes[own + i])
            self.depth[own] += 1
            self.keys.append(key)


def _each_text(give: Callable[[_Suffixes, list[str]], Iterator[pa.RecordBatch]]):
    """A task's work on ``lang, text``: ``give`` for about ``TEXT`` bytes of text at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, langs, size = [], [], 0
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1), strict=True):
                raw, lang = (text.as_py() or "").encode("utf-8", "replace").lower(), lang.as_py()
                while len(raw) > TEXT:
                    # A long text is cut at a gap; the words after it complete the last suffixes.
                    end = _END.search(raw, TEXT)
                    end = end.start() if end else len(raw)
                    after = _NEXT_WORDS.match(raw, end)
                    yield from give(_Suffixes([raw[: after.end() if after else len(raw)]], [lang], end), [lang])
                    raw = raw[end:]
                if texts and size + len(raw) > TEXT:
                    yield from give(_Suffixes(texts, langs, None), langs)
                    texts, langs, size = [], [], 0
                texts.append(raw)
                langs.append(lang)
                size += len(raw) + 1
        if texts:
            yield from give(_Suffixes(texts, langs, None), langs)

    return run


def _frequent_prefixes(found: _Suffixes, langs: list[str]) -> Iterator[pa.RecordBatch]:
    """Prefixes with at least ``SHARE`` of the suffixes at hand, and the words of each language."""
    least = len(found.depth) * SHARE
    own, frequent = np.arange(len(found.depth)), []
    for i in range(LONGEST - 1):
        own = own[found.depth[own] > i]
        keys, place, number = np.unique(found.keys[i][own], return_inverse=True, return_counts=True)
        frequent.append((keys[number >= least], number[number >= least]))
        own = own[(number >= least)[place]]
    keys, number = (np.concatenate(column) for column in zip(*frequent, strict=True))
    names = sorted(set(langs))
    words = np.bincount(np.array([names.index(lang) for lang in langs])[found.owner], minlength=len(names))
    yield pa.RecordBatch.from_arrays(
        [
            pa.concat_arrays([pa.nulls(len(keys), pa.string()), pa.array(names, pa.string())]),
            pa.concat_arrays([pa.array(keys.view(np.int64)), pa.nulls(len(names), pa.int64())]),
            pa.array(np.concatenate([number, words])),
        ],
        ["lang", "prefix", "number"],
    )


def _grouped_suffixes(frequent: np.ndarray, groups: int):
    """Distinct suffixes with their number, packed by group and language."""

    def give(found: _Suffixes, langs: list[str]) -> Iterator[pa.RecordBatch]:
        _, first, number = np.unique(found.keys[-1], return_index=True, return_counts=True)
        # Words of the prefix that decides on the group.
        prefix, words = found.keys[0][first], np.ones(len(first), np.uint8)
        for i in range(LONGEST - 1):
            divided = np.flatnonzero((words == i + 1) & np.isin(prefix, frequent))
            prefix[divided] = found.keys[i + 1][first[divided]]
            words[divided] += 1
        names = sorted(set(langs))
        lang = np.array([names.index(lang) for lang in langs])[found.owner[first]]
        block = (prefix % np.uint64(groups)).astype(np.int64) * len(names) + lang
        order = np.argsort(block, kind="stable")
        first, number, words, block = first[order], number[order].astype(np.uint32), words[order], block[order]
        depth = found.depth[first]
        texts = _strings(found.letters, found.starts[first], found.ends[first + depth - 1] + 1)
        offsets, letters = np.frombuffer(texts.buffers()[1], np.int32), memoryview(texts.buffers()[2])
        flags = (depth + 8 * words).astype(np.uint8)
        heads = np.flatnonzero(np.diff(block, prepend=-1))
        pack = zstandard.ZstdCompressor(level=1).compress
        packed = [
            pack(b"".join([number[a:b].tobytes(), flags[a:b].tobytes(), letters[offsets[a] : offsets[b]]]))
            for a, b in zip(heads, np.append(heads[1:], len(block)), strict=True)
        ]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(block[heads] // len(names), pa.int32()),
                pa.array(names, pa.string()).take(pa.array(block[heads] % len(names))),
                pa.array(np.diff(heads, append=len(block)), pa.int32()),
                pa.array(packed, pa.binary()),
            ],
            ["part", "lang", "many", "packed"],
        )

    return give


def _words_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word in ``texts`` put together."""
    starts, hashes, waiting, at, size = [], [], [], 0, 0
    for text in [*texts, None]:
        if waiting and (text is None or size + len(text) > PIECE):
            own = word_hashes(b"".join(waiting))
            starts.append(own[0] + at)
            hashes.append(own[1])
            waiting, at, size = [], at + size, 0
        if text is not None:
            waiting.append(text)
            size += len(text)
    return np.concatenate(starts), np.concatenate(hashes)


def _subtree(lang: str, blocks: list[tuple[np.ndarray, np.ndarray, bytes]]) -> Iterator[pa.RecordBatch]:
    """Phrases of a group with their occurrences, from the suffixes below them.

    A phrase that other groups have too is given with its share; any other with
    fewer than ``LEAST`` occurrences is left out.
    """
    number, flags = (np.concatenate([block[i] for block in blocks]) for i in (0, 1))
    texts = [block[2] for block in blocks]
    starts, hashes = _words_of(texts)
    letters = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.append(starts[1:], len(letters)) - 1
    number, depth, divided = number.astype(np.int64), (flags & 7).astype(np.int64), flags >> 3
    first = np.cumsum(depth) - depth
    key, own = np.zeros(len(depth), np.uint64), np.arange(len(depth))
    for i in range(LONGEST):
        own = own[depth[own] > i]
        if not len(own):
            break
        key[own] = mixed(key[own] * _FACTOR + hashes[first[own] + i])
        own = own[np.argsort(key[own])]
        heads = np.flatnonzero(np.append(True, key[own][1:] != key[own][:-1]))
        total = np.add.reduceat(number[own], heads)
        chosen = (total >= LEAST) | (np.maximum.reduceat(divided[own], heads) > i + 1)
        row = first[own[heads[chosen]]]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([lang], pa.string()).take(pa.array(np.zeros(len(row), np.int32))),
                _strings(letters, starts[row], ends[row + i]),
                pa.array(np.full(len(row), i + 1, np.int32)),
                pa.array(total[chosen]),
            ],
            ["lang", "phrase", "words", "a"],
        )


def _phrase_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Phrases of all groups of a task; the blocks of a group follow each other."""
    current, blocks = None, []
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for part, lang, many, packed in zip(*batch.columns, strict=True):
            group, many = (part.as_py(), lang.as_py()), many.as_py()
            if group != current and blocks:
                yield from _subtree(current[1], blocks)
                blocks = []
            current, raw = group, unpack(packed.as_py())
            blocks.append((np.frombuffer(raw, np.uint32, many), np.frombuffer(raw, np.uint8, many, 4 * many), raw[5 * many :]))
    if blocks:
        yield from _subtree(current[1], blocks)


def phrase_counts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Phrases with at least ``LEAST`` occurrences, and the number of words of each language.

    ``lang, phrase, words, a`` has phrases of up to ``LONGEST`` words, joined by
    spaces; ``lang, n`` counts all words.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    read = texts.mapInArrow(_each_text(_frequent_prefixes), "lang string, prefix long, number long")
    totals = stored(read.groupBy("lang", "prefix").agg(F.sum("number").alias("n")))
    sizes = totals.where("lang is not null").select("lang", "n")
    words = sizes.agg(F.sum("n")).first()[0] or 0
    # No more than 1 / SHARE prefixes of each length.
    frequent = totals.where(F.col("prefix").isNotNull() & (F.col("n") >= words * SHARE)).select("prefix").toArrow()
    frequent = np.sort(frequent.column(0).to_numpy().view(np.uint64))
    tasks = max(-(-words // TASK), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    groups = max(-(-words // GROUP), tasks)
    packed = texts.mapInArrow(_each_text(_grouped_suffixes(frequent, groups)), "part int, lang string, many int, packed binary")
    grouped = packed.repartitionById(tasks, F.col("part") % tasks).sortWithinPartitions("part", "lang")
    parts = grouped.mapInArrow(_phrase_totals, "lang string, phrase string, words int, a long")
    phrases = parts.groupBy("lang", "phrase", "words").agg(F.sum("a").alias("a")).where(F.col("a") >= LEAST)
    return stored(phrases), sizes


def _inner_phrases() -> Column:
    """All shorter phrases of two words or more within ``phrase``."""
    words = F.split("phrase", " ")
    inner = [
        F.when(F.col("words") >= start + length, F.array_join(F.slice(words, start + 1, length), " "))
        for length in range(2, LONGEST)
        for start in range(LONGEST - length + 1)
    ]
    whole = F.col("phrase")
    return F.filter(F.array(*inner), lambda phrase: phrase.isNotNull() & (phrase != whole))


def without_covered(candidates: DataFrame) -> DataFrame:
    """``candidates`` but for those that a longer one mostly accounts for."""
    inner = candidates.where("words > 2").select("lang", F.explode(_inner_phrases()).alias("phrase"), F.col("a").alias("longer"))
    both = candidates.unionByName(inner, allowMissingColumns=True)
    rated = both.groupBy("lang", "phrase").agg(F.max("a").alias("a"), F.max("words").alias("words"), F.max("longer").alias("longer"))
    return rated.where(F.col("longer").isNull() | (100 * F.col("longer") < COVERED * F.col("a"))).drop("longer")


def collocations(docs: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    Returns ``lang, rank, phrase, a, l, r, n, score``. ``a`` counts the phrase,
    ``l`` and ``r`` the parts it falls into at its weakest cut, ``n`` all words of
    the language; ``score`` is ``2000000 * a / (l + r)``, floored. Words are parted
    by spaces and tabs, A-Z count as a-z, and no phrase goes across punctuation
    or a line's end. Rows without a language count as ``und``. Null and empty
    texts have no words, repeated rows count again, and an empty table gives no
    rows. Of equal scores the more frequent phrase comes first, then the first in
    byte order.
    """
    phrases, sizes = phrase_counts(docs)
    kept = without_covered(phrases.where("words > 1"))
    cuts = kept.withColumn("k", F.explode(F.expr("sequence(1, words - 1)"))).withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
    cuts = cuts.withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    left = phrases.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    score = F.expr("cast(2000000 * cast(a as decimal(20,0)) div (l + r) as bigint)")
    scored = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).withColumn("score", score)
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
