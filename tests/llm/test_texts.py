"""Text operators against brute force, exact round trips and held-out accuracy, odd rows included.

All texts, addresses, numbers and pages here are made up for the tests."""

import os
import random
import re
import sys
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm import html_blocks, langid, lm_scoring, main_text, mixing, packing, pii, quotes, simhash
from ledgerloom.llm.ngram_trie import EliasFano, to_disk
from ledgerloom.llm.spelling import ROWS, Spelling
from ledgerloom.llm.tokens import CachedTokenizer

LONG = "alpha beta gamma " * 4000
TEXTS = ["one two three four five six", "one two three four five six", None, "", " \n ", "hi", LONG,
         "one  two\tthree four \n five six", "Ünï çødé 👍 text 12,000.5 don't", "<|endoftext|> plain   words "]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd documents: nulls, repeats, an empty source, a clashing column and a null key."""
    rows = [(i, t, ("a", "b", None)[i % 3], 1) for i, t in enumerate(TEXTS)] + [(None, "one two", "a", 1), (3, "", "a", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, component_id int")


def test_near_duplicates_match_brute_force(spark, docs):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(words, k=400)) for _ in range(30)]
    texts += [t + " extra" for t in texts[:10]] + [t + " extra more" for t in texts[:10]]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").unionByName(
        docs.select(F.col("doc_id") + 1000, "text").toDF("doc_id", "text"))
    rows = simhash.near_duplicates(table).collect()
    assert len(rows) == table.count()
    prints = [int(r.fingerprint, 16) for r in rows]
    labels = [r.doc_id if r.doc_id is not None else 1 << 40 for r in rows]
    for _ in rows:
        labels = [min(labels[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    assert labels == [1 << 40 if r.component_id is None else r.component_id for r in rows]
    kept = simhash.keep_one_each(table)
    assert kept.count() == len({r.component_id for r in rows}) and kept.columns == table.columns


def test_one_row_of_each_group_is_kept(spark):
    rows = [(5, "a b c d", 1), (5, "a b c d", 1), (5, "a b c d", 2), (None, "a b c d", 3), (7, "a b c d", 4),
            (None, "only without keys", 5), (None, "only without keys", 6), (None, "another one of these", 7),
            (5, "same key but other words", 8), (9, None, 9), (9, "", 10)]
    table = spark.createDataFrame(rows, "doc_id long, text string, n int").repartition(4)
    kept = simhash.keep_one_each(table).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [
        (0, "another one of these"), (0, "only without keys"), (5, "a b c d"), (5, "same key but other words"), (9, "")]


def test_tokens_and_packing_lose_nothing(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), path, width=64).collect()
    whole, windows = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(whole.setdefault(r.doc_id, []))
        whole[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == windows.get(r.sequence_id, 0)
        windows[r.sequence_id] = r.offset + len(r.ids) // 4
    assert whole == {i: plain.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(TEXTS)}
    assert max(windows.values()) <= 64
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_remembered_words_stay_small():
    """Words that never come again, made up for the test, don't fill a worker's memory."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = CachedTokenizer(file.read())
    letters = str.maketrans("0123456789", "abcdefghij")
    for first in range(0, 500_000, 1000):
        tokenizer.encode(" ".join(str(n).translate(letters) for n in range(first, first + 1000)))
    halves = [half for kept in (tokenizer.words, tokenizer.first, tokenizer.rest) for half in (kept, kept.older)]
    assert sum(sys.getsizeof(h) + sum(sys.getsizeof(k) + sys.getsizeof(v) for k, v in h.items()) for h in halves) < 100e6


def test_mix_meets_targets_and_repeats(spark, docs):
    rng = random.Random(2)
    rows = [(i, rng.choice(["x"] * 6 + ["y", "z", None]), rng.randint(0, 50)) for i in range(6000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, size long")
    plan = [r.asDict(True) for r in mixing.plan_mix(table, "doc_id", "source", "size").collect()]
    again = mixing.take_mix(table.repartition(5), "doc_id", "source", "size")
    taken = {}
    for r in plan:
        name = r["document"]["source"]
        taken.setdefault(name, [0, r["source_size"], r["target"]])[0] += r["copies"] * r["size"]
        assert 0 <= r["copies"] <= 2
    assert again.count() == sum(r["copies"] for r in plan)
    assert sum(t for _, _, t in taken.values()) == pytest.approx(1.5 * sum(n for _, _, n in rows))
    assert all(got == pytest.approx(target, rel=0.05) and target <= 2 * size for got, size, target in taken.values())
    assert mixing.plan_mix(docs.withColumn("size", F.length("text")), "doc_id", "source", "size").count() == docs.count()


def test_personal_data_and_contexts(spark):
    texts = {i: f"please call me {200 + i} 555 {1000 + i} or ring office +1 {200 + i} 555 {1000 + i} today" for i in range(12)}
    texts |= {50: "ring office 555 1234 now", 51: "paid 555 1234 coins", 52: None, 53: "a.b@c.de, 1.2.3.4 999.1.1.1 x 4111 1111 1111 1111",
              54: "9" * 50000, 55: "a" * 50000 + "@", 56: "x👍 +44 20 7946 0958"}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in pii.find_personal_data(table).select("doc_id", pii.describe("base").alias("base"),
                                                                       pii.describe("spans").alias("spans")).collect()}
    assert found[53].base == "email:0:8,ip:10:17,card:30:49" and found[56].base == "phone:3:19"
    assert (found[50].base, found[50].spans) == ("", "phone:12:20")
    assert found[51].spans == found[52].spans == found[54].spans == found[55].spans == ""
    clean = {r.doc_id: r.text for r in pii.redact(table).collect()}
    assert clean[53] == "[email], [ip] 999.1.1.1 x [card]" and clean[52] is None and clean[54] == texts[54]


def test_phone_numbers_in_any_grouping(spark):
    # Numbers made up for the test.
    forms = ["5551234567", "555.123.4567", "01 23 45 67 89", "030 12345678", "(030) 123-4567", "555 1234"]
    rows = [(i, f"ring office +1 {200 + i} 555 {1000 + i} today") for i in range(30)]
    rows += [(100 + i, f"ring office {form} today") for i, form in enumerate(forms)]
    rows += [(200, "we paid 5551234567 coins"), (201, "ring office 123456 today"), (202, "ring office 5551234567 20 times")]
    clean = {r.doc_id: r.text for r in pii.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [clean[100 + i] for i in range(len(forms))] == ["ring office [phone] today"] * len(forms)
    assert [clean[i] for i in (200, 201, 202)] == [rows[-3][1], rows[-2][1], "ring office [phone] 20 times"]


def test_thousands_of_addresses_in_one_text(spark):
    # Addresses made up for the test.
    text = " ".join(f"mail u{i}@site{i}.org or call +1 200 555 {1000 + i % 9000}," for i in range(5_000))
    table = spark.createDataFrame([(1, text, "mine", 2)], "doc_id long, text string, spans string, its_key int")
    got = pii.redact(table).first()
    assert got.text == " ".join(["mail [email] or call [phone],"] * 5_000) and (got.spans, got.its_key) == ("mine", 2)


def test_languages_on_held_out_texts(spark):
    rng, rows = random.Random(3), []
    for lang, parts in (("one", ["ka", "to", "mi"]), ("two", ["sch", "ein", "und"])):
        rows += [(" ".join("".join(rng.choices(parts, k=3)) for _ in range(20)), lang, i % 4 == 0) for i in range(80)]
    rows += [(None, "one", True), ("123 !", None, True), ("", "two", False), (LONG, None, True)]
    table = spark.createDataFrame(rows, "text string, lang string, held boolean")
    got = langid.label_documents(table, ~F.col("held")).where("held").collect()
    assert all(r.predicted.lang == r.lang for r in got if r.lang and r.text)
    assert {r.text: r.predicted.lang for r in got if not r.lang or not r.text}.items() >= {None: "und", "123 !": "und"}.items()
    assert langid.label_documents(table.limit(0), ~F.col("held")).count() == 0


def test_scores_match_counts_and_beat_them(spark, docs):
    rng, words = random.Random(4), [f"w{i}" for i in range(50)]
    follow = {w: rng.sample(words, 2) for w in words}

    def text():
        out = [rng.choice(words)]
        while len(out) < 80:
            out.append(rng.choice(follow[out[-1]]))
        return " ".join(out)

    table = spark.createDataFrame([(i, text()) for i in range(300)], "doc_id long, text string").unionByName(
        docs.selectExpr("doc_id + 1000 doc_id", "text"))
    for shard in (3_000_000, 5_000):
        got = lm_scoring.score_texts(table, F.col("doc_id") % 5 != 1, shard_tokens=shard).collect()
        held = [r for r in got if r.held_out and r.doc_id and r.doc_id < 1000]
        assert len(got) == table.count() and all(np.isfinite(r.score) for r in got)
        assert sum(r.score for r in held) > 0.5 * sum(r.base_score for r in held)
    assert lm_scoring.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_scores_do_not_depend_on_shards(spark):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(rng.choices(words, [1 / (n + 1) for n in range(400)], k=100))) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    one, many = ({r.doc_id: r.score for r in lm_scoring.score_texts(table, F.col("doc_id") % 5 != 1, shard_tokens=size).collect()}
                 for size in (3_000_000, 2_000))
    assert max(abs(one[i] - many[i]) for i in one) < 1


def test_tokens_travel_in_small_blocks(spark):
    rng = random.Random(8)  # made-up words, all of them rare
    rows = [(i, " ".join(f"w{rng.randrange(100_000)}" for _ in range(500)), True) for i in range(400)]
    deal = lm_scoring._deal(20, {}, Spelling(np.arange(ROWS * 256) % 97.0))
    blocks = spark.createDataFrame(rows, "key long, text string, learn boolean").coalesce(1).mapInPandas(deal, "shard int, wide boolean, block binary")
    assert blocks.agg(F.sum(F.length("block"))).first()[0] < 26 * 400 * 501


def test_common_words_travel_without_their_hashes(spark):
    rng = random.Random(9)  # made-up words, all of them known to every task
    words = [f"w{i}" for i in range(20_000)]
    rows = [(i, " ".join(rng.choices(words, k=500)), True) for i in range(400)]
    common = lm_scoring._hashes([w.encode() for w in words])
    deal = lm_scoring._deal(20, {}, Spelling(np.arange(ROWS * 256) % 97.0), common)
    blocks = spark.createDataFrame(rows, "key long, text string, learn boolean").coalesce(1).mapInPandas(deal, "shard int, wide boolean, block binary")
    assert blocks.agg(F.sum(F.length("block"))).first()[0] < 12 * 400 * 501


def test_scores_do_not_depend_on_common_words(spark):
    rng = random.Random(10)
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(rng.choices(words, [1 / (n + 1) for n in range(400)], k=60))) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    none, some, most = ({r.doc_id: r.score for r in lm_scoring.score_texts(
        table, F.col("doc_id") % 5 != 1, shard_tokens=5_000, common_words=n).collect()} for n in (0, 40, 1 << 18))
    assert none == pytest.approx(some) and none == pytest.approx(most)


def test_first_words_are_scored_after_a_start(spark):
    rows = [(i, "hello " + "a b c d e f g h " * 10, True) for i in range(200)] + [(i, "hello", True) for i in range(200, 300)]
    table = spark.createDataFrame([*rows, (900, "hello", False), (901, "a", False)], "doc_id long, text string, learn boolean")
    got = {r.doc_id: r for r in lm_scoring.score_texts(table, F.col("learn")).collect()}
    assert got[900].score > -0.6 and got[901].score < -3 and got[900].n_tokens == 2


def test_rare_words_before_a_pair_stay_apart(spark):
    # So many rare words that any fixed number of classes would mix some of them up.
    rare = [f"r{i}" for i in range(3000)]
    rows = [(i, "x y z " * 20_000, True) for i in range(10)]
    rows += [(100 + i, f"{word} m {'p' if i < 1500 else 'q'}", True) for i, word in enumerate(rare)]
    rows += [(10_000 + i, f"s{i} m {end}", False) for i in range(3000) for end in "pq"]
    got = lm_scoring.score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"), F.col("learn")).where(
        "held_out").groupBy("doc_id").agg((F.max("score") - F.min("score")).alias("gap")).collect()
    assert len(got) == 3000 and max(r.gap for r in got) < 0.1


def test_very_long_unseen_words_have_finite_scores(spark):
    long = "".join(random.Random(6).choices("abcdefghij/=", k=60_000))
    rows = [(i, "one two three four", True) for i in range(20)]
    rows += [(100, f"one two {long[:5000]} four", False), (101, f"{long[:5000]} two", False), (102, f"one {long}", False),
             (103, f"{long[5000:9000]} two", True), (104, f"one {long[:2500]} four", False)]
    got = {r.doc_id: r.score for r in lm_scoring.score_texts(
        spark.createDataFrame(rows, "doc_id long, text string, learn boolean"), F.col("learn")).collect()}
    assert all(np.isfinite(score) for score in got.values())
    assert got[102] < got[100] < got[104] < got[0]


def test_elias_fano_reads_and_finds():
    rng = np.random.default_rng(5)
    for values in (np.array([], int), np.array([0]), np.array([7, 7, 7]), np.sort(rng.integers(0, 1 << 40, 5000)),
                   np.unique(np.r_[rng.integers(0, 9000, 5000), 1 << 45])):
        coded = EliasFano(values)
        assert (coded[np.arange(len(values))] == values).all()
        asked = np.r_[values, rng.integers(0, 1 << 46, 500), rng.integers(0, 9000, 500)].astype(np.int64)
        at = coded.find(asked)
        assert ((at >= 0) == np.isin(asked, values)).all() and (values[at[at >= 0]] == asked[at >= 0]).all()


def test_arrays_on_disk_leave_no_file_open(tmp_path):
    values = np.arange(0, 1 << 20, 7)
    coded, before = EliasFano(values), len(os.listdir("/proc/self/fd"))
    to_disk([coded], str(tmp_path))
    assert (coded[np.arange(len(values))] == values).all()
    del coded  # a mapped array holds its file
    assert len(os.listdir("/proc/self/fd")) == before


def test_article_text(spark):
    filler = "some words that tell of nothing much here. " * 3
    html = (f"<html><title>no</title><nav><a href=x>Home</a></nav><div class=ad>Buy it now</div><article><h1>Title &amp; more</h1>"
            f"<p>First <b>bold</b><br>line. {filler}<p>Second\n  one. {filler}</article><form><label>Your mail</label></form>"
            f"<section class=comments><p>Nice one!</p></section><footer>&copy; us</footer><script>'</p>'</script>")
    table = spark.createDataFrame([(1, html), (2, None), (3, ""), (4, "<p"), (5, html)], "page_id long, html string")
    got = {r.page_id: r.main_text for r in main_text.extract_main_text(table).collect()}
    filler = filler.strip()
    assert got[1] == got[5] == f"Title & more First bold line. {filler} Second one. {filler}"
    assert got[2] == got[3] == ""


def test_very_long_and_deep_pages_take_linear_time():
    # Pages made up for the test: deep nesting, many items in a deep list, unclosed tags and a cut-off comment.
    started = time.process_time()
    deep = html_blocks.blocks("<div class=menu>x" * 50_000)
    assert len(deep) == 50_000 and all(b.text == "x" for b in deep)
    assert np.abs(html_blocks.features(deep)).max() < 100
    items = html_blocks.blocks("<ul>" + "<div>" * 20_000 + "<li>item</b>" * 20_000)
    assert [b.text for b in items] == ["item"] * 20_000
    assert [b.text for b in html_blocks.blocks("<p>one</p>" + "<a " * 100_000 + "<!-- two")] == ["one", "<a " * 99_999 + "<a"]
    assert time.process_time() - started < 30


def test_pages_of_any_length_are_labelled_alike():
    rng = np.random.default_rng(3)
    model = main_text.BlockLabeller(5, units=4)
    model.out[:] = rng.standard_normal(8)
    pages = [rng.standard_normal((n, 5)).astype(np.float32) for n in (3, 0, 70_000, 9, 2_000)]
    for page, together in zip(pages, model.label(pages), strict=True):
        assert len(together) == len(page)
        assert np.allclose(together, model.label([page])[0], atol=1e-5)


def test_conversations_from_quotes(spark):
    rows = [(1, "Hello there"), (2, "Hello there"), (3, "Fine, thanks\n\nAnna wrote:\n> Hello\n"), (4, "Good!\n> hello there"),
            (5, "> > Hello there\n> Good!\nSee you"), (6, None), (None, "lost"), (7, "> never written\nnew"), (7, "> never written\nnew")]
    got = {r.message_id: r for r in quotes.link_conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert {i: (r.conversation_id, r.parent_id, r.depth) for i, r in got.items()} == {
        1: (1, None, 0), 2: (2, None, 0), 3: (3, None, 0), 4: (2, 2, 1), 5: (2, 4, 2), 6: (6, None, 0), 7: (7, None, 0)}
    assert [got[i].text for i in (3, 4, 5, 6, 7)] == ["Fine, thanks", "Good!", "See you", "", "new"]


def test_very_long_quotes_are_cut_out(spark):
    # Mail made up for the test: very many quoted lines, a very deep quote, Windows line ends and a long gap.
    rows = [(1, "the first words"), (2, "an answer\n\nThey wrote:\n" + "> the first words\n" * 100_000), (3, ">" * 50_000 + " deep\nown"),
            (4, "reply\r\n> the first words\r\n> \r\nend"), (5, "a" + " " * 200_000 + "b ")]
    got = {r.message_id: r for r in quotes.link_conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert {k: r.text for k, r in got.items() if k < 5} == {1: "the first words", 2: "an answer", 3: "own", 4: "reply\r\nend"}
    assert len(got[5].text) == 200_002 and got[4].parent_id == 1
