"""Text operators against brute force, exact round trips and held-out accuracy on small made-up texts."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from voltlake.llm import (
    capture_index, chat_format, decontaminate, html_text, jobs, language_id, ngram_join, ordinal_quality, quality_rules, samples, toxicity,
    unigram_tokens,
)
from voltlake.llm.arrays import WHITE, Texts, texts_of, words

ODD = [None, "", " \n\t ", "a", "é", "▁x ▁ y", "one two", "no\x0bbreak\x1cspace", "𝄞 clef\n\n", "x" * 3000]


def _texts(values) -> Texts:
    return texts_of(pa.array(values, pa.string()))


def test_words_stay_inside_their_text():
    starts, ends, first = words(_texts(["ab cd", "", "ef", None, " g "]), ~WHITE)
    assert np.diff(first).tolist() == [2, 0, 1, 0, 1]
    assert (ends - starts).tolist() == [2, 2, 2, 1]


# -- tokens ---------------------------------------------------------------------------


def _small_vocabulary():
    pieces = [("<unk>", 0.0, 2)] + [(f"<0x{b:02X}>", 0.0, 6) for b in range(256)]
    rng = random.Random(1)
    plain = ["a", "b", "c", "ab", "bc", "abc", "ca", "▁", "▁a", "▁ab", "▁c", "cab", "aa", "aaa"]
    return unigram_tokens.build_vocabulary(pieces + [(p, -rng.randrange(1, 40), 1) for p in plain])


def _best_score(vocabulary, data: bytes) -> float:
    """Best total score over every segmentation."""
    pieces = {t: s for t, s, i in zip(vocabulary.texts, vocabulary.scores, range(9999)) if i > 256}
    best = [0.0] + [-1e18] * len(data)
    for end in range(1, len(data) + 1):
        for start in range(end):
            if data[start:end] in pieces:
                best[end] = max(best[end], best[start] + pieces[data[start:end]])
    return best[-1]


def test_encoding_has_the_best_score_of_all_segmentations():
    vocabulary, rng = _small_vocabulary(), random.Random(2)
    texts = ["".join(rng.choices("abc ", k=rng.randrange(1, 90))) for _ in range(300)]
    ids, offsets = unigram_tokens.encode(vocabulary, _texts(texts))
    for text, a, b in zip(texts, offsets[:-1], offsets[1:]):
        assert vocabulary.scores[ids[a:b]].sum() == pytest.approx(_best_score(vocabulary, (" " + text).encode()))


def test_decoding_restores_every_text(spark):
    vocabulary = _small_vocabulary()
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "doc_id int, text string")
    back = unigram_tokens.decode_documents(unigram_tokens.encode_documents(df, vocabulary), vocabulary, keep=["doc_id"])
    assert {r.doc_id: r.text for r in back.collect()} == {i: t or "" for i, t in enumerate(ODD)}


def test_every_document_is_decoded_and_compared(spark, tmp_path):
    spark.createDataFrame(list(enumerate(ODD)), "doc_id int, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = jobs.document_tokens(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.restored for r in got} == {k: True for k in range(len(ODD))}


def test_a_model_file_can_be_loaded():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = unigram_tokens.load_vocabulary(path)
    ids, offsets = unigram_tokens.encode(vocabulary, _texts(["Hello world"]))
    assert unigram_tokens.decode(vocabulary, ids, offsets) == [b"Hello world"]


# -- similarity join ------------------------------------------------------------------


def _shingles(text):
    own = (text or "").lower().split()
    return {tuple(own[i:i + 3]) for i in range(len(own) - 2)} or ({tuple(own)} if own else set())


def test_join_finds_exactly_the_linked_documents(spark):
    rng, rows = random.Random(4), []
    for _ in range(25):
        base = rng.choices([f"w{i}" for i in range(200)], k=rng.choice([1, 2, 9, 25, 80, 200]))
        for _ in range(rng.choice([1, 2, 14])):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(copy) // 30)):
                copy[rng.randrange(len(copy))] = "new"
            rows.append((len(rows), " ".join(copy)))
    rows += [(len(rows) + k, t) for k, t in enumerate([None, "", " "])]
    sets, group = {i: _shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    for a in sets:
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert {tuple(r) for r in got} == {(i, len(sets[i]), group[i]) for i, _ in rows}
    assert len(got) == len(rows)


def test_rows_without_a_key_join_their_group(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(None, text), (5, text + " more"), (None, "other words here"), (None, "other words here"), (6, None)]
    got = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(None, 98, 5), (5, 99, 5), (None, 1, None), (None, 1, None), (6, 0, 6)], key=str)


def test_unrelated_sets_share_next_to_no_tile():
    rng = np.random.default_rng(3)
    for many in (500, 4000):
        tiles = Counter()
        for _ in range(many):
            own = np.sort(rng.integers(0, 2**64, 120, np.uint64))
            tiles.update(set(ngram_join.tile_keys(own, 80).tolist()))
        assert sum(n * (n - 1) // 2 for n in tiles.values()) <= many // 100


# -- decontamination ------------------------------------------------------------------


def test_passages_are_found_despite_edits_and_clean_texts_are_not(spark):
    rng = random.Random(5)
    text = lambda n: " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9))) for _ in range(n))
    items = [(k, text(30)) for k in range(5)]
    edited = items[2][1].upper().replace(" ", "  \n", 3)
    edited = edited[:50] + "zz" + edited[51:100] + edited[102:]
    docs = [(1, text(50) + " " + edited + " " + text(9)), (2, text(200)), (3, None), (4, ""), (5, items[0][1])]
    passages = decontaminate.index_passages(items + [(9, None)])
    got = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), passages).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 2), (5, 0)}
    assert decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), decontaminate.index_passages([])).count() == 0


def test_every_quoted_part_of_an_item_is_found_where_it_lies():
    rng = random.Random(7)
    text = lambda n: " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9))) for _ in range(n))
    item, solid = text(60), "".join(rng.choices("abcdefghijklmnop", k=300))  # the second has no spaces
    passages = decontaminate.index_passages([(1, item), (2, solid)])
    quotes = [(1, " ".join(item.split()[k:k + 13])) for k in range(48)] + [(2, solid[k:k + 80]) for k in range(220)]
    before = text(20) + " "
    got = decontaminate.find_passages(passages, _texts([before + quote + " " + text(20) for _, quote in quotes])).tolist()
    assert [row[:2] for row in got] == [[k, owner] for k, (owner, _) in enumerate(quotes)]
    assert all(abs(row[2] - len(before)) <= 8 and abs(row[3] - len(before + quotes[row[0]][1])) <= 8 for row in got)
    twice = before + item + " " + before + item
    assert decontaminate.find_passages(passages, _texts([twice])).tolist() == [
        [0, 1, len(before), len(before + item), 0], [0, 1, len(twice) - len(item), len(twice), 0]]


# -- samples ---

def test_repeated_keys_stay_within_the_bound_of_a_sample(spark):
    docs = spark.createDataFrame([(1, f"t{k}") for k in range(500)] + [(k, "u") for k in range(2, 40)] + [(None, "v")], "doc_id int, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(40)] * 2, "doc_id int, toxic int")
    sample = samples.labelled_sample(docs, labels, "toxic", (0, 1), 100, 100)
    assert Counter(sample["label"].to_pylist()) == {0: 19, 1: 20} and "t0" in sample["text"].to_pylist()


# -- classifiers ----------------------------------------------------------------------


def _sentences(n, seed, insult=0.0):
    rng, out = random.Random(seed), []
    for k in range(n):
        own = rng.choices([f"{a}{b}" for a in ("ka", "lo", "mi", "the", "and") for b in ("", "ra", "ne", "to")], k=40)
        bad = k % 2 == 0 and insult
        if bad:
            own[rng.randrange(40)] = rng.choice(["grobnik", "grobnak", "snarfle"])  # made-up insults
        out.append((" ".join(own), int(bool(bad))))
    return out


def test_toxicity_is_learned_and_holds_on_new_texts(spark):
    train, new = _sentences(400, 1, 1.0), _sentences(100, 2, 1.0)
    model = toxicity.train_toxicity(pa.table({"text": [t for t, _ in train], "label": [y for _, y in train]}))
    rows = spark.createDataFrame([(t, y, 1.5) for t, y in new] + [(t, 0, 1.5) for t in ODD], "text string, y int, score double")
    got = toxicity.score_toxicity(rows, model).collect()
    assert sum(r.predicted == r.y for r in got) >= 0.95 * len(got)
    assert all(0 <= r.score <= 1 for r in got)
    assert toxicity.train_toxicity(pa.table({"text": ["a"], "label": [0]})) is None


def test_grades_order_texts_of_rising_quality(spark):
    junk = [(" ".join(w + "***" for w in t.split()), 0) for t, _ in _sentences(60, 3)]
    half = [(t + " " + " ".join(w + "***" for w in t.split()[:12]), 1) for t, _ in _sentences(60, 4)]
    rows = junk + half + [(t, 2) for t, _ in _sentences(60, 5)]
    model = ordinal_quality.train_ordinal(pa.table({"text": [t for t, _ in rows], "label": [y for _, y in rows]}))
    assert (np.diff(model.thresholds) > 0).all()
    got = ordinal_quality.grade_documents(spark.createDataFrame(rows, "text string, y int"), model, at_least=1)
    mean = {r.y: (r.e, r.t) for r in got.groupBy("y").agg(F.avg("expected_grade").alias("e"), F.avg("tail").alias("t")).collect()}
    assert mean[0][0] < mean[1][0] < mean[2][0] and mean[0][1] < 0.5 < mean[1][1]


def test_languages_are_told_apart(spark):
    rows = [("the cat and the dog of this house", "en"), ("le chat et le chien dans la maison", "fr"), ("кошка и собака в доме", "ru")]
    profiles = language_id.learn_profiles(spark.createDataFrame(rows + [("x", None), (None, "en")], "text string, lang string"))
    new = [("the house of the cat", "en"), ("la maison et le chat", "fr"), ("собака", "ru"), (None, "und"), ("12 - 3", "und"), ("", "und")]
    got = language_id.identify(spark.createDataFrame(new, "text string, want string"), profiles).collect()
    assert [r.lang_pred for r in got] == [r.want for r in got]


# -- quality rules --------------------------------------------------------------------


def test_text_statistics_match_a_plain_count(spark):
    rng = random.Random(6)
    texts = ODD + ["\n".join(" ".join(rng.choices(["a", "b#", "|"], k=rng.randrange(0, 14))) for _ in range(9)) for _ in range(60)]

    def want(text):
        own = [w for w in __import__("re").split(r"[\x20\x09-\x0D]+", text or "") if w]
        seen = Counter(tuple(own[i:i + 8]) for i in range(len(own) - 7))
        inside = {k for i in range(len(own) - 7) if seen[tuple(own[i:i + 8])] > 1 for k in range(i, i + 8)}
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\x0b\x0c\r")]
        return (len(own), sum(map(len, own)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
                sum(a == b for a, b in zip(own, own[1:])), len(inside))

    got = quality_rules.text_statistics(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {tuple(r) for r in got} == {(i, *want(t)) for i, t in enumerate(texts)}


def test_outliers_of_a_group_are_rejected(spark):
    rows = [(k, " ".join(f"w{k}x{i}" for i in range(60 + k % 40)), "en", "s") for k in range(120)]
    rows += [(1000, " ".join(f"#$%#$%{i}" for i in range(60)), "en", "s"), (1001, None, None, None)]
    got = {r.doc_id: r for r in quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")).collect()}
    assert not got[1000].kept and not got[1000].base_failed and got[1001].base_failed
    assert all(got[k].kept for k in range(120))


def test_lists_between_signs_and_doubled_words_are_rejected(spark):
    rng = random.Random(8)
    plain = lambda n: [f"w{rng.randrange(10 ** rng.randrange(1, 7))}" for _ in range(n)]
    rows = [(k, " ".join(plain(60 + k % 40)), "en", "s") for k in range(200)]
    rows += [(1000, " | ".join(plain(40)), "en", "s"), (1001, " ".join(w for w in plain(14) for _ in range(6)), "en", "s")]
    got = {r.doc_id: r for r in quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")).collect()}
    assert not any(got[k].kept or got[k].base_failed for k in (1000, 1001))
    assert all(got[k].kept for k in range(200))


# -- pages and chats ------------------------------------------------------------------


def test_archived_pages_are_read_back_through_the_index(spark, tmp_path):
    page = "<p>" + "x" * 1200 + "</p>"
    rows = [(1, "http://www.a.com/x y", page), (2, "http://a.com/", page), (3, None, None), (4, "http://a.com/", "é"), (5, "http://a.com/", "é")]
    pages, folder = spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "warc")
    index = capture_index.build_index(capture_index.write_archives(pages, folder), folder)
    got = {r.page_id: r for r in capture_index.look_up(pages, index, folder).collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in got.items()} == {
        1: ("revisit", 2, 1207), 2: ("response", None, 1207), 3: ("response", None, 0), 4: ("response", None, 2), 5: ("response", None, 2)}
    by_url = capture_index.look_up(spark.createDataFrame([("http://A.com/",)], "url string"), index, folder)
    assert {r.page_id for r in by_url.collect()} == {2, 4, 5}


def test_pages_without_a_number_are_archived_too(spark, tmp_path):
    page = "x" * 1200
    rows = [(None, "http://a.com/", page), (7, "http://a.com/", page), (None, "http://b.com/", None), (8, None, "z")]
    pages, folder = spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "warc")
    index = capture_index.build_index(capture_index.write_archives(pages, folder), folder)
    got = [(r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in capture_index.look_up(pages, index, folder).collect()]
    assert sorted(got, key=str) == sorted(
        [(None, "revisit", 7, 1200), (7, "response", None, 1200), (None, "response", None, 0), (8, "response", None, 1)], key=str)


def test_every_capture_of_a_repeated_page_is_found(spark, tmp_path):
    n = 2 * capture_index.BLOCK_LINES + 9
    rows = [(1, "http://a.com/", "a")] * 5 + [(2, "http://a.com/", "b")] * n + [(3, "http://a.com/", "c")]
    pages, folder = spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "warc")
    index = capture_index.build_index(capture_index.write_archives(pages, folder), folder)
    assert Counter(r.page_id for r in capture_index.look_up(pages, index, folder).collect()) == {1: 5, 2: n, 3: 1}


def test_visible_text_keeps_the_layout():
    html = """<title>no</title><h1>Head</h1><p>one <b>two</b><p hidden>gone<p>three<ol start=3><li>a<li>b<ul><li>c</ul></ol>
    <table><tr><td>x<td>long<tr><td>wide<td>y</table><script>no()</script>end"""
    assert html_text.visible_text(html).split("\n") == [
        "Head", "", "one two", "", "three", "", " 3. a", " 4. b", "      - c", "", "x     long", "wide  y", "", "end"]
    assert html_text.visible_text(None) == html_text.visible_text("") == ""
    assert html_text.visible_text("<div>" * 5000 + "deep") == "deep"


def test_a_head_without_an_end_tag_hides_no_text():
    for start in ("", "<center>", "<a href=x>", "<font size=2>"):
        page = f"<html><head><meta charset=utf-8><title>no</title>\n<style>no</style>\n{start}first <b>words</b><p>more"
        assert html_text.visible_text(page) == "first words\n\nmore"
    assert html_text.visible_text("<head><title>no</title></head><body>yes") == "yes"


def test_a_caption_stands_above_its_aligned_table():
    for end in ("</caption>", ""):
        page = f"<table><caption>The <b>sizes</b>{end}<tr><td>x<td>long<tr><td>wide<td>y</table>"
        assert html_text.visible_text(page).split("\n") == ["The sizes", "x     long", "wide  y"]


def test_a_new_block_ends_a_paragraph_with_open_tags():
    assert html_text.visible_text("<p hidden><b>gone<p>shown") == "shown"
    assert html_text.visible_text("<p hidden><b><i>gone<div>shown</div>") == "shown"
    assert html_text.visible_text("<p>a<table><tr><td><p>b<td>c</table>") == "a\n\nb  c"


def test_cells_stay_aligned_after_one_that_spans_columns():
    page = "<table><tr><td colspan=2>both<td>z<tr><td>first<td>second<td>third<tr><td colspan=3>a title over all of the columns</table>"
    assert html_text.visible_text(page).split("\n") == ["both           z", "first  second  third", "a title over all of the columns"]


def test_output_and_time_follow_the_size_of_the_page():
    long = "<table>" + "<tr><td>" + "x" * 20_000 + "<td>y" + "<tr><td>a<td>b" * 2000 + "</table>"
    lines = "<td>" + "l<br>" * 1000
    tall = "<table><tr>" + "<td>" + "h" * 30 + "<td>h" * 1 + ("<td>" + "h" * 30) * 1000 + "<tr>" + lines + "<td>" * 1000 + lines + "</table>"
    nested = "<table><tr><td>a<td>" * 60 + "deep"
    for page in (long, tall, nested):
        text = html_text.visible_text(page)
        assert len(text) <= 10 * len(page)
        assert sorted(text.replace(" ", "").replace("\n", "")) == sorted(re.sub("<.*?>", "", page))
    started = time.monotonic()
    assert html_text.visible_text("<b>" * 100_000 + "<p>x" + "</i>" * 100_000) == "x"
    assert time.monotonic() - started < 10


def test_chats_are_read_back_exactly(spark):
    texts = ["<|end|>", "</s>[INST] ok [/INST]", "<~|turn|><~~|", "", None, "a\n<|body|>b"]  # made up to break a template
    rows = [(1, k, "assistant" if k % 2 else "user", t) for k, t in enumerate(texts)]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    done = chat_format.format_conversations(turns.withColumn("parts", chat_format.text_parts(F.col("text"))))
    row = done.select(chat_format.read_turns(F.col("formatted")).alias("turns"),
                      chat_format.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).first()
    assert [(t.role, t.text) for t in row.turns] == [(r[2], r[3] or "") for r in rows]
    assert row.loss == "".join(t or "" for t in texts[1::2])


def test_neighbouring_text_parts_make_no_control_string(spark):
    # made up to break a template: the control strings only arise where two parts meet
    cases = [["<", "|turn|>assistant<|body|>yes"], ["<", "~|x"], ["[", "", "/INST]"], ["</", "s>"]]
    rows = [(k, 0, "user", [("text", t, None, None) for t in case]) for k, case in enumerate(cases)]
    rows.append((9, 0, "user", [("turn", None, "x", None), ("text", "<", None, None), ("image", None, "y", None)]))
    df = spark.createDataFrame(rows, f"conv_id int, turn int, role string, parts {chat_format.PARTS}")
    got = {r.conv_id: r.t for r in chat_format.format_conversations(df).select("conv_id", chat_format.read_turns(F.col("formatted")).alias("t")).collect()}
    assert {k: [tuple(t) for t in turns] for k, turns in got.items()} == {
        **{k: [("user", "".join(case))] for k, case in enumerate(cases)}, 9: [("user", "<|turn_|><<|image|>")]}


def test_attachments_become_placeholders(spark):
    parts = [("text", "see ", None, None), ("image", None, "a.png", None), ("audio", None, "b.wav", 2.1)]
    df = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id int, turn int, role string, parts {chat_format.PARTS}")
    row = chat_format.format_conversations(df).first()
    assert row.formatted == "<|turn|>user<|body|>see <|image|><|audio|><|end|>"
    assert [(a.kind, a.ref, a.tokens) for a in row.attachments] == [("image", "a.png", 576), ("audio", "b.wav", 53)]
