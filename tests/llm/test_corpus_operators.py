"""The corpus operators on small rows, odd ones included, against plain versions."""

from __future__ import annotations

import math
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from ridepulse.llm import embedding_dedup, fingerprint, html_text, language, line_dedup, minhash_dedup, mixing, packing, toxicity, warc
from tokenizers import Tokenizer

DOCS = "doc_id long, text string, lang string, source string, n_chars long, block string"


def words(seed: int, count: int) -> str:
    letters = np.random.default_rng(seed).integers(97, 123, (count, 6)).astype(np.uint8)
    return " ".join(bytes(w).decode() for w in letters)


@pytest.fixture(scope="module")
def docs(spark):
    long = words(1, 5000)
    near = words(2, 300)
    texts = [words(3, 80), words(3, 80), near, near + " end", None, "", " \n\t", "one", "one", long, long + " more words", "Ünïcode ß 漢字 <|endoftext|>\x85 x"]
    rows = [(i, t, None if i % 5 == 4 else "en", [None, "a", "b"][i % 3], None, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1], DOCS).cache()


@pytest.mark.parametrize("tile", [minhash_dedup.TILE, 1])
def test_near_duplicates_match_all_pairs(docs, monkeypatch, tile):
    monkeypatch.setattr(minhash_dedup, "TILE", tile)
    sets = {}
    for row in docs.collect():
        own = (row.text or "").lower().split()
        sets[row.doc_id] = {tuple(own[i : i + 3]) for i in range(max(1, len(own) - 2))} if own else set()
    first = {a: min(b for b in sets if a == b or (sets[a] and len(sets[a] & sets[b]) >= 0.85 * len(sets[a] | sets[b]))) for a in sets}
    found = minhash_dedup.near_duplicates(docs, 3, 85).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: (r.component_id, r.n_shingles) for r in found} == {i: (first[i], len(sets[i])) for i in sets}


def test_vectors_match_all_pairs(spark):
    random = np.random.default_rng(0)
    base = random.normal(size=(40, 16))
    vectors = np.concatenate([base, base[:15] + random.normal(size=(15, 16)) * 0.25, base[:3] * 2]).astype(np.float32)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(100, None), (101, []), (102, [0.0] * 16), (103, [float("nan")] * 16), (104, [None] * 16)]
    found = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert {r.vec_id: r.n_links for r in found} == {**dict(enumerate(links.tolist())), **{i: 0 for i, _ in odd}}


@pytest.mark.parametrize("candidates", [embedding_dedup.CANDIDATES, 3])
def test_vectors_of_every_length_are_compared(spark, monkeypatch, candidates):
    monkeypatch.setattr(embedding_dedup, "CANDIDATES", candidates)
    random = np.random.default_rng(2)
    long, short = random.normal(size=(30, 16)), random.normal(size=(4, 8))
    rows = list(enumerate([*long, *short, *(short * 3), *(long[:5] + 0.1)]))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in rows], "vec_id long, embedding array<float>")
    unit = {i: v / np.linalg.norm(v) for i, v in rows}
    links = {i: sum(i != j and len(a) == len(b) and a @ b >= 0.9 for j, b in unit.items()) for i, a in unit.items()}
    assert {r.vec_id: r.n_links for r in embedding_dedup.near_duplicate_vectors(frame).collect()} == links
    assert embedding_dedup.near_duplicate_vectors(frame.limit(0)).count() == 0


def test_links_just_over_the_limit_are_found(spark):
    random = np.random.default_rng(3)
    base, other = random.normal(size=(2, 3000, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    other -= (other * base).sum(axis=1, keepdims=True) * base
    near = 0.905 * base + np.sqrt(1 - 0.905**2) * other / np.linalg.norm(other, axis=1, keepdims=True)
    rows = [(i, v.tolist()) for i, v in enumerate([*base, *near])]
    found = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert found.where("n_links = 1").count() == 6000


def test_links_within_a_large_group_of_near_copies(spark):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(900, 64))
    vectors[::3] = vectors[0] + random.normal(size=(300, 64)) * 0.25
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum() - len(unit)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert links > 80_000
    assert 0.99 * links <= sum(r.n_links for r in found) <= links + 2


def test_packing_keeps_every_token_and_fills_sequences(docs):
    path = packing.tokenizer_path()
    plain = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs.dropDuplicates(["doc_id"]), path).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for doc_id, text in texts.items():
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist()
        assert ids == plain.encode(text, add_special_tokens=False).ids + [0]
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert ends.get(r.sequence_id, 0) == r.offset
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048
    assert len(ends) <= math.ceil(sum(ends.values()) / 2048) + 1


@pytest.mark.parametrize("text", ["", "a<|endoftext|> b", " " * 1_000_000, "a" + " \n" * 500_000 + "b c", "x" + "\u3000" * 20_000 + "\ny", "<|endoftext|>" + " " * 10_001 + "7"])
def test_ids_equal_the_vocabularys_own_tokenizer(text):
    path = packing.tokenizer_path()
    assert packing.token_ids(packing.tokenizer(path), text).tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_packing_plan_uses_exact_complements():
    plan = packing.packing_plan({7: 2, 3: 1, 2: 1, 1: 1}, 10)
    assert plan[:, 2].max() == 1


def test_repeated_passage_goes_and_the_rest_stays(spark):
    passage = ". ".join(words(i, 12).capitalize() for i in range(6)) + ". "
    first, second = "Start here. " + passage + words(20, 9), words(21, 9) + ".\n" + passage + "The end."
    rows = [(1, first, 0), (2, second, 0), (3, None, None), (4, "", 0), (5, "All rights reserved.", 20), (6, "All rights reserved.", 20)]
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, n_chars long")).collect()}
    assert found == {1: first, 2: words(21, 9) + ".\nThe end.", 3: None, 4: "", 5: rows[4][1], 6: rows[5][1]}


def test_grams_take_one_row_for_each_document(spark):
    rows = [(1, " ".join(f"w{i}" for i in range(200))), (2, "too short"), (3, None)]
    kept = [r for r in line_dedup._grams(spark.createDataFrame(rows, "doc_id long, text string")).collect() if r.grams]
    assert [r.doc_id for r in kept] == [1]
    assert len(kept[0].grams) == len(kept[0].places) == len(kept[0].lengths) > 5


def test_passages_with_different_words_of_equal_short_hash_stay(spark):
    # Spark's 32-bit hash is the same for these two words, one of which is in every 30 words of its text.
    texts = [f"{words(30, 20)} {word} {words(31, 20)}" for word in ("w254943", "w267111")]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == dict(enumerate(texts))


def test_repeated_passages_of_any_shape_are_found(spark):
    han = "".join(chr(0x4E00 + int(x)) for x in np.random.default_rng(5).integers(0, 5000, 240))
    shapes = [words(30 + i, 50) for i in range(8)]  # one long sentence each
    shapes += [words(40, 30) + ". " + words(41, 30) + "."]
    shapes += [words(42, 60).replace(" ", "\n\n"), words(43, 60).replace(" ", "! ")]
    rows, whole = [], {}
    for i, passage in enumerate(shapes):
        # An earlier text holds only the beginning of the passage.
        rows += [(10 * i, " ".join(passage.split()[:20])), (10 * i + 1, f"{words(50 + i, 7)} {passage} {words(70 + i, 7)}")]
        rows += [(10 * i + 2, f"{words(90 + i, 40)} {passage} {words(110 + i, 40)}")]
        whole[10 * i + 2] = f"{words(90 + i, 40)} {words(110 + i, 40)}"
    rows += [(500, han[:160]), (501, han[200:] + han[20:140] + han[160:200])]
    whole[501] = han[200:] + han[160:200]
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == dict(rows) | whole


def test_words_of_a_text_join_to_the_text(spark):
    texts = ["", " ", "\n", "a b", " a b ", "a\n\nb\n", "a\n\n\nb", "a  b\n c", "\na", "a\tb\r\nc", "漢字かな text 漢", "한국어 그 말\nb", "x\x01y z", "\n\na b"]
    frame = spark.createDataFrame([(x,) for x in texts], "text string")
    for text, words, bare in frame.select("text", line_dedup.text_words(F.col("text")), line_dedup.bare_words(F.col("text"))).collect():
        assert "".join(words) == text
        assert bare == [x.strip(" \n\r\t\f\x0b") for x in words]
        assert len(words) >= len(text.split())


def test_mixing_reaches_targets(spark):
    rows = [(i, "w " * (i % 7 + 1), [None, "a", "b", "c"][i % 4]) for i in range(2000)] + [(5000, None, "a"), (5001, " ", None)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    found = mixed.collect()
    assert len(found) == len(rows)
    assert all(r.taken <= 3 * r["size"] for r in found)
    taken, target = {}, {}
    source = {i: s for i, _, s in rows}
    for r in found:
        taken[source[r.doc_id]] = taken.get(source[r.doc_id], 0) + r.taken
        target[source[r.doc_id]] = r.target
    assert all(abs(taken[s] - target[s]) <= 14 for s in target)
    assert sorted(mixed.collect()) == sorted(found)


def test_main_text_of_a_page():
    page = (
        "<title>T</title><nav><p>Home. Long enough to look like a sentence of its own.</p></nav><script>'</p>'</script>"
        "<article><h1>Head &amp; more</h1><p>First  <b>par</b>t\n here.<div class='ad'>Buy now.</div><p>Second one, which is longer.</article>"
        "<div id=comments><p>A reader wrote a rather long comment here.</p></div><footer>&copy; me</footer>"
    )
    assert html_text.main_text(page) == "Head & more\nFirst part here.\nSecond one, which is longer."
    assert html_text.main_text(page.replace("<h1>", "<svg class='icon'/><h1>")) == html_text.main_text(page)
    assert html_text.main_text(None) == html_text.main_text("<p") == ""


@pytest.mark.parametrize(
    "layout",
    [
        "<div class='content has-sidebar'>{}</div>",
        "<form id=aspnetForm>{}</form>",
        "<div class='sidebar layout'>{}</div>",
        "<div class='widget'><article><header class='entry-header'>{}</article></div>",
        "<article><header class='entry-header'>{}</article>",
    ],
)
def test_main_text_in_wrappers_named_like_other_parts(layout):
    text = "<h1>A headline of five words</h1></header><p>First paragraph, long enough to be read as a sentence of the text.</p><p>Second one, which is longer.</p>"
    beside = "<div class='sidebar'><p>Read our other texts, which are very good, too.</p></div>"
    kept = "A headline of five words\nFirst paragraph, long enough to be read as a sentence of the text.\nSecond one, which is longer."
    assert html_text.main_text("<nav>Home</nav>" + layout.format(text + beside) + "<footer>Me</footer>") == kept


# Made-up pages without an article element.
FIRST, LAST = "This is the first paragraph, which is long enough to be text.", "And this is the last one, which is just as long as the first."


@pytest.mark.parametrize(
    ("between", "lines"),
    [
        ("<ul><li>Two eggs<li>Flour<li>Some milk</ul>", ["Two eggs", "Flour", "Some milk"]),
        ("<h2>Prices</h2><table><tr><th>Size<th>Price<tr><td>Small<td>3</table>", ["Prices", "Size", "Price", "Small", "3"]),
        ("<ul><li><a href=/>Home</a><li><a href=/n>News</a></ul>", []),
    ],
)
def test_short_lists_and_tables_within_text_stay(between, lines):
    page = f"<nav>Home</nav><div><p>{FIRST}</p>{between}<p>{LAST}</p></div><ul><li>Imprint<li>Contact</ul>"
    assert html_text.main_text(page) == "\n".join([FIRST, *lines, LAST])


@pytest.mark.parametrize("comments", ["<section id=comments><article><p>{}</p></article></section>", "<article class=comment><p>{}</p></article>"])
def test_comments_marked_up_as_articles_go(comments):
    remark = "A reader wrote this long comment, which has more than twenty words, so that it looks just like a part of the main text of a page."
    assert html_text.main_text(f"<article><p>{FIRST}</p><p>{LAST}</p></article>" + comments.format(remark) * 2) == f"{FIRST}\n{LAST}"
    assert html_text.main_text(f"<div><p>{FIRST}</p><p>{LAST}</p></div>" + comments.format(remark) * 2) == f"{FIRST}\n{LAST}"


def test_archives_round_trip_over_small_ranges(spark, scratch_dir):
    random = np.random.default_rng(1)
    pages = [(i, f"http://x/{i} y", bytes(random.integers(32, 127, 3000).astype(np.uint8)).decode()) for i in range(30)]
    pages += [(40, None, None), (41, "u", ""), (42, "v", pages[3][2]), (43, "big", "é" * (9 << 20))]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch_dir + "/warc")
    for split in (1000, 32 << 20):
        found = {r.page_id: r for r in warc.read_archives(spark, scratch_dir + "/warc", split).collect()}
        assert len(found) == len(pages)
        assert found[42].record_type == "revisit" and found[42].refers_to == 3 and found[42].payload_bytes == 3000
        assert found[41].refers_to == 40
        assert all(bytes(found[i].payload).decode() == (html or "") for i, _, html in pages if i not in (41, 42))


def test_language_by_compression(spark):
    kinds = {"xx": "alpha beta gamma delta ", "yy": "eins zwei drei vier "}
    rows = [(i, kinds[lang] * 5, lang) for i, lang in enumerate(["xx", "yy"] * 10)] + [(50, None, "xx"), (51, "12 !", "yy"), (52, "text", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language.identify(docs, language.language_dictionaries(docs)).collect()}
    assert [found[i] for i in (0, 1, 50, 51)] == ["xx", "yy", "und", "und"]


def test_fingerprints_merge_and_compare(docs):
    a, b = words(5, 900), words(6, 900)
    whole = fingerprint.sketch(a + b)
    parts = fingerprint.merge(fingerprint.merge(fingerprint.sketch(a), fingerprint.sketch(b)), fingerprint.sketch((a + b)[len(a) - 7 : len(a) + 7]))
    assert (whole == parts).all()
    assert abs(fingerprint.resemblance(fingerprint.sketch(a), whole) - 0.5) < 0.15
    assert fingerprint.containment(fingerprint.sketch(a), whole) > 0.7
    assert fingerprint.compare_with_edited(docs).count() == docs.count()
    assert fingerprint.compare_with_edited(docs.limit(0)).count() == 0


def test_toxic_words_are_learned_from_whole_texts():
    # Made-up insults among made-up words.
    texts = [words(i % 50, 60) + (" zorgle blarnk" if i % 4 == 0 else "") + words(i % 37, 20) for i in range(240)]
    model = toxicity.fit(texts, [int(i % 4 == 0) for i in range(240)])
    scores = toxicity.predict([words(90, 400) + " zorgle blarnk " + words(91, 400), words(92, 400), None, ""], model)
    assert scores[0] >= 0.3 > scores[1]
    assert scores[2] == scores[3] == 0


def test_empty_tables(docs):
    none = docs.limit(0)
    assert minhash_dedup.near_duplicates(none).count() == 0
    assert packing.pack_documents(none, packing.tokenizer_path()).count() == 0
    assert line_dedup.remove_repeated_lines(none).count() == 0
    assert mixing.mix(none).count() == 0


def test_word_count_is_by_ascii_space(docs):
    sizes = {r.doc_id: r["size"] for r in mixing.mix(docs).collect()}
    assert sizes == {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs.collect()}


def test_toxicity_training_keeps_no_copies_of_overlapping_windows(monkeypatch):
    monkeypatch.setattr(toxicity, "EPOCHS", 1)
    monkeypatch.setattr(toxicity, "STEPS", 0)
    toxicity.fit(["a b", "c d"], [0, 1])  # makes the tables that all texts share
    texts = [" ".join(f"w{(i * 7 + k) % 500}" for k in range(20_000)) for i in range(60)]
    tracemalloc.start()
    try:
        toxicity.fit(texts, [i % 2 for i in range(60)])
        assert tracemalloc.get_traced_memory()[1] < 45 * 60 * 20_000
    finally:
        tracemalloc.stop()


def test_toxicity_reads_long_words_to_their_end():
    # Made-up sentences without spaces; only the last characters differ.
    start = "今天天氣很好我們一起去公園散步然後回家吃飯" * 4
    texts = [start + ("壞壞壞" if i % 2 else "好好好") + "吧" * (i % 3) for i in range(120)]
    model = toxicity.fit(texts[:80], [i % 2 for i in range(80)])
    scores = toxicity.predict(texts[80:], model)
    assert scores[1::2].min() > scores[::2].max()
    assert all(len(trigrams[2]) == 0 or trigrams[2].max() <= toxicity.LONGEST_WORD + 3 for _, trigrams, _, _ in toxicity._read(texts))
