"""Removing repeated passages by winnowing over words.

A text is cut into words; in scripts without spaces, into characters. Of
``WINDOW`` neighbouring words the one with the least hash is an anchor, and the
``RUN_WORDS`` words from there on are a gram. Any passage of 50 words holds a
whole window of grams, so it shares one with every other copy. A gram is as long
as the shortest run that is deleted, so its first place in the table alone
proves a repeat. From there the run is extended both ways.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.stored import stored

# Words of a gram, which are also the fewest that are deleted; and characters
# of a gram that starts in a script without spaces.
RUN_WORDS, RUN_CHARACTERS = 30, 60
# Passages are certain to be found from RUN_WORDS + WINDOW - 1 words on. Anchors
# of a longer run lie no further apart than this, so runs are extended as far.
WINDOW = 21

# Thai to Lao, Burmese, Khmer, Chinese and Japanese, full-width forms.
_UNSPACED = r"[฀-໿က-႟ក-៿⺀-鿿豈-﫿＀-￯\x{20000}-\x{3FFFF}]"
_BETWEEN = rf"(?<=\s)(?=\S)|(?<={_UNSPACED})(?![\s\p{{M}}])"


# What stands between words while a text is cut.
_MARK = "\x01"


def _plainly_spaced(text: Column) -> Column:
    """Whether words stand apart by one space, one new line or one blank line, so that plain replacing finds them."""
    unusual = [text.contains(x) for x in ("  ", " \n", "\n ", "\n\n\n", "\t", "\r", "\f", "\x0b", _MARK)]
    # Patterns take longer than counting, which tells that most texts are ASCII.
    beyond_ascii = F.octet_length(text) > F.length(text)
    return ~reduce(Column.__or__, unusual) & ~(beyond_ascii & text.rlike(r"[\x{E00}-\x{10FFFF}]") & text.rlike(_UNSPACED))


def text_words(text: Column) -> Column:
    """The words of a text with the white space after them; joined, they give the text again."""
    marked = F.replace(F.replace(text, F.lit(" "), F.lit(" " + _MARK)), F.lit("\n"), F.lit("\n" + _MARK))
    marked = F.replace(marked, F.lit(f"\n{_MARK}\n"), F.lit("\n\n"))
    return F.when(_plainly_spaced(text), F.split(F.rtrim(marked, F.lit(_MARK)), _MARK)).otherwise(F.split(text, _BETWEEN))


def bare_words(text: Column) -> Column:
    """The words of a text without white space, as many as ``text_words`` gives."""
    lines = F.replace(F.replace(text, F.lit("\n\n"), F.lit(" ")), F.lit("\n"), F.lit(" "))
    trimmed = F.transform(F.split(text, _BETWEEN), lambda x: F.btrim(x, F.lit(" \n\r\t\f\x0b")))
    return F.when(_plainly_spaced(text), F.split(F.rtrim(lines), " ")).otherwise(trimmed)


def _let(name: str, value: str, body: str) -> str:
    """SQL for ``body`` with ``name`` standing for ``value``, which is computed once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _window_least(keys: str) -> str:
    """SQL for the least of each element and the ``WINDOW`` - 1 after it, from windows of half the width."""
    width = 1
    while width < WINDOW:
        step = min(width, WINDOW - width)
        keys = _let("k", keys, f"zip_with(k, slice(k, {step + 1}, size(k)), (x, y) -> least(x, y))")
        width += step
    return keys


def _grams(docs: DataFrame) -> DataFrame:
    """``doc_id, grams, places, lengths``: the chosen grams, their first words and numbers of words, as arrays.

    A row for each document takes a third of the room that a row for each gram takes.
    """
    # The hash in the upper bits and the place in the lower ones.
    keys = f"transform(slice(bare, 1, size(bare) - {RUN_WORDS} + 1), (x, i) -> shiftleft(cast(hash(x) as bigint), 31) | i)"
    windows = f"slice({_window_least(keys)}, 1, greatest(size(bare) - {RUN_WORDS} - {WINDOW} + 2, 1))"
    anchors = f"transform(array_distinct({windows}), k -> cast(k & 2147483647 as int))"
    gram = "named_struct('gram', xxhash64(slice(bare, i + 1, {0})), 'at', i, 'many', {0}Y)"
    # Most words sort before all unspaced scripts, so few are matched with the pattern.
    either = f"if(bare[i] >= '\u0e00' and bare[i] rlike r'^{_UNSPACED}', {gram.format(RUN_CHARACTERS)}, {gram.format(RUN_WORDS)})"
    found = f"filter(transform({anchors}, i -> {either}), g -> g.at + g.many <= size(bare))"
    packed = _let("g", found, "named_struct('grams', g.gram, 'places', g.at, 'lengths', g.many)")
    cut = docs.where("doc_id is not null and text is not null").select("doc_id", F.array(bare_words(F.col("text"))).alias("texts"))
    return cut.select("doc_id", F.inline(F.expr(f"transform(texts, bare -> if(size(bare) >= {RUN_WORDS}, {packed}, null))")))


def _one_by_one(grams: DataFrame) -> DataFrame:
    """``doc_id, gram, at, many``: a row for each gram of :func:`_grams`."""
    each = F.inline(F.arrays_zip("grams", "places", "lengths")).alias("gram", "at", "many")
    return grams.select("doc_id", each).withColumn("many", F.col("many").cast("int"))


def _hashes(words: str) -> str:
    return rf"transform({words}, x -> hash(btrim(x, ' \n\r\t\u000b\u000c')))"


def _before(at: str, words: str = "words") -> str:
    """SQL for the words before place ``at``, the nearest first."""
    return f"reverse(slice({words}, greatest({at} - {WINDOW}, 0) + 1, least({at}, {WINDOW})))"


def _after(at: str, words: str = "words") -> str:
    return f"slice({words}, {at} + 1, {WINDOW})"


def _equal(a: str, b: str) -> str:
    """SQL for how many leading elements of two arrays are equal."""
    # Within a long run all are, which is seen without going through them one by one.
    differs = f"array_position(concat(zip_with(own, {b}, (x, y) -> not (x <=> y)), array(true)), true)"
    return _let("own", a, f"if(own = {b}, size(own), cast({differs} as int) - 1)")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, matches``: grams that an earlier place has too, with the words around that place.

    Earlier means a smaller ``doc_id``, or a smaller position in the same
    document without overlap.
    """
    grams = _one_by_one(stored(_grams(docs)))
    place = F.struct("doc_id", "at", "many")
    firsts = grams.groupBy("gram").agg(F.min(place).alias("first"), F.count("*").alias("times")).where("times > 1")
    places = firsts.groupBy(F.col("first.doc_id").alias("doc_id")).agg(F.collect_list(F.struct("gram", "first.at", "first.many")).alias("places"))
    around = f"""transform(places, p -> named_struct('gram', p.gram, 'first', p.at, 'end', p.at + p.many,
        'before', transform({_before("p.at")}, x -> hash(x)), 'after', transform({_after("p.at + p.many")}, x -> hash(x))))"""
    sources = places.join(docs.select("doc_id", "text"), "doc_id").select("doc_id", "places", F.array(bare_words(F.col("text"))).alias("texts"))
    # Stored, so that the join deals out both sides anew and a common gram can be split.
    sources = stored(sources.select(F.col("doc_id").alias("source"), F.inline(F.expr(f"transform(texts, words -> {around})[0]"))))
    matches = grams.join(sources, "gram").where("doc_id != source or at >= end")
    room = F.when(F.col("doc_id") == F.col("source"), F.col("at") - F.col("end")).otherwise(WINDOW).alias("room")
    return matches.groupBy("doc_id").agg(F.collect_list(F.struct("at", "many", room, "before", "after")).alias("matches"))


def _without_matches() -> str:
    """SQL for the text of ``words`` without the runs around ``matches``."""
    low = f"m.at - least(m.room, {_equal(_before('m.at', 'hashes'), 'm.before')})"
    high = f"m.at + m.many + {_equal(_after('m.at + m.many', 'hashes'), 'm.after')}"
    runs = _let("hashes", _hashes("words"), f"array_sort(transform(matches, m -> named_struct('low', {low}, 'high', {high})))")
    # Runs that touch become one.
    joined = f"""aggregate({runs}, named_struct('done', cast(array() as array<struct<low:int,high:int>>), 'low', 0, 'high', 0),
        (a, r) -> if(r.low <= a.high,
            named_struct('done', a.done, 'low', a.low, 'high', greatest(a.high, r.high)),
            named_struct('done', concat(a.done, array(named_struct('low', a.low, 'high', a.high))), 'low', r.low, 'high', r.high)),
        a -> concat(a.done, array(named_struct('low', a.low, 'high', a.high), named_struct('low', size(words), 'high', size(words)))))"""
    between = "if(i = 0, '', array_join(slice(words, cuts[i - 1].high + 1, greatest(c.low - cuts[i - 1].high, 0)), ''))"
    return _let("cuts", joined, f"concat(array_join(slice(words, 1, cuts[0].low), ''), array_join(transform(cuts, (c, i) -> {between}), ''))")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with every repeated passage deleted except its first copy.

    Returns the rows and columns of ``docs`` with ``text`` shortened and, where
    there is such a column, ``n_chars`` counted anew. Short lines that recur,
    such as licence notes, stay. A text made only of repeated passages becomes
    empty. Null and empty texts stay as they are; rows that share an id lose
    the same words.
    """
    found = repeated_passages(docs).withColumnRenamed("matches", "_matches")
    cut = _let("words", "_words", _let("matches", "_matches", _without_matches()))
    words = F.when(F.col("_matches").isNotNull(), text_words(F.col("text"))).alias("_words")
    text = F.when(F.col("_matches").isNull(), F.col("text")).otherwise(F.expr(cut))
    kept = docs.join(found, "doc_id", "left").select("*", words).withColumn("text", text)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(F.col("_matches").isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return kept.select(*docs.columns)
