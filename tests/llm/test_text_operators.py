"""Text operators on small invented rows: against plain rules, round trips and odd rows."""

from __future__ import annotations

import base64
import random
import re
import zlib
from itertools import combinations
from urllib.parse import quote

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsegrid.llm.language_id import identify_language, learn_languages
from pulsegrid.llm.main_text import extract_main_text, fit_content_model, main_texts
from pulsegrid.llm.near_duplicates import link_near_duplicates
from pulsegrid.llm.packing import first_fit_decreasing, pack_documents
from pulsegrid.llm.page_layouts import labelled_pages
from pulsegrid.llm.pseudonyms import permuted, pseudonymise
from pulsegrid.llm.quality import score_quality
from pulsegrid.llm.secret_scan import find_secrets, find_spans, redact
from pulsegrid.llm.source_mix import highest_quotients, mix_sources, take_mix

DOCS = "doc_id long, text string, lang string, source string, n_chars long, component_id string, size string, label string"


def documents(spark, texts, source="s"):
    rows = [(i, t, "en", source, len(t or ""), "x", "x", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def brute_force_components(texts, words, percent):
    sets = []
    for text in texts:
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(own[i:i + words]) for i in range(len(own) - words + 1)} or ({tuple(own)} if own else set()))
    label = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    return [(i, len(s), x) for i, (s, x) in enumerate(zip(sets, label))]


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_equal_brute_force(spark, words, percent):
    rng = random.Random(1)
    texts = [None, "", " \n", "One two", "one TWO", "one two three", "É é"]
    for _ in range(12):
        base = [f"w{rng.randint(0, 60)}" for _ in range(rng.randint(8, 150))]
        for _ in range(5):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = f"v{rng.randint(0, 500)}"
            texts.append(" ".join(copy))
    found = link_near_duplicates(documents(spark, texts), words, percent).collect()
    assert sorted(map(tuple, found)) == brute_force_components(texts, words, percent)


def test_near_duplicates_of_an_empty_table(spark):
    assert link_near_duplicates(documents(spark, []).where("false")).collect() == []


def test_language_is_learned_and_odd_texts_are_undetermined(spark):
    rng = random.Random(2)
    words = {"aa": ["kala", "mana", "tola", "sana"], "bb": ["strk", "vlcz", "prst", "krkz"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=30)), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    train = spark.createDataFrame(rows[:60], "doc_id long, text string, lang string")
    asked = spark.createDataFrame([*rows[60:], (100, None, "aa"), (101, "", "aa"), (102, "12 !?", "aa")], train.schema)
    found = {r.doc_id: r for r in identify_language(asked.withColumn("score", F.lit("x")), learn_languages(train)).collect()}
    assert all(found[i].lang_pred == lang and 0 < found[i].score <= 1 for i, _, lang in rows[60:])
    assert [(found[i].lang_pred, found[i].score) for i in (100, 101, 102)] == [("und", 0.0)] * 3
    assert learn_languages(train.where("false")) is None


SECRET = 'password = "made-up-for-test"'  # invented for the tests


@pytest.mark.parametrize("wrap", [
    str, quote, lambda s: quote(quote(s)), lambda s: "".join(f"\\u{ord(c):04x}" for c in s),
    lambda s: base64.b64encode(s.encode()).decode(), lambda s: base64.b64encode(zlib.compress(s.encode())).decode(),
    lambda s: base64.b64encode(base64.b64encode(quote(s).encode())).decode()])
def test_secrets_are_found_in_nested_layers(wrap):
    text = "é start " + wrap(SECRET) + " end"
    spans = [s for s in find_spans(text) if s[0] == "assign"]
    assert spans
    assert all(8 <= start < end <= len(text) - 4 for _, start, end, _ in spans)
    assert "made-up" not in redact(text) and redact(text).startswith("é start ") and redact(text).endswith(" end")


def test_open_secrets_follow_the_patterns(spark):
    texts = ["token: short", "API_KEY='abcdef-ghijkl'", "AKIA" + "A1" * 7, "AKIA123", "x" + "0123456789abcdef" + "g", None, ""]
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(documents(spark, texts)).collect()}
    assert found[0] == found[3] == found[5] == found[6] == []
    assert found[2] == [("access", 0, 18, 0)] and found[4] == [("hex", 1, 17, 0)]


def test_seats_go_to_the_highest_quotients():
    rng = np.random.default_rng(0)
    for _ in range(50):
        sizes, seats = rng.integers(0, 1000, 7), int(rng.integers(0, 60))
        given = np.zeros(7, int)
        for _ in range(seats if sizes.sum() else 0):
            given[np.argmax(sizes / (given + 0.5))] += 1
        assert highest_quotients(sizes, seats).tolist() == given.tolist()


def test_mix_meets_its_targets_and_gives_the_texts(spark):
    rows = [(i, " w" * (i % 37), s, 0) for i, s in enumerate(["a", "b", "c", None] * 100)] + [(7, None, "a", 0), (8, "", "z", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, taken int")
    found = mix_sources(docs).join(docs.select("doc_id", "source").distinct(), "doc_id").collect()
    assert all(0 <= r.taken <= 2 * r["size"] for r in found)
    assert sorted(mix_sources(docs).collect()) == sorted(mix_sources(docs.repartition(5)).collect())
    whole = mix_sources(docs).groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    assert all(abs(r.taken - r.target) <= 16 for r in whole)
    words = take_mix(docs).select(F.sum(F.regexp_count("text", F.lit("w")))).first()[0]
    assert words == sum(r.taken for r in whole)


def test_first_fit_decreasing_equals_the_plain_search():
    rng = random.Random(4)
    for _ in range(50):
        sizes, bins = [rng.randint(1, 50) for _ in range(rng.randint(0, 40))], []
        for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
            place = next((b for b in bins if sum(sizes[j] for j in b) + sizes[i] <= 50), None)
            bins.append([i]) if place is None else place.append(i)
        assert first_fit_decreasing(sizes, 50) == bins


def test_packed_pieces_give_back_every_document(spark):
    from tokenizers import Tokenizer
    import os

    texts = ["", None, "word " * 5000, "a\n\n b", "x<|endoftext|>y", *(f"text number {i}" for i in range(30))]
    rows = pack_documents(documents(spark, texts)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        ids = np.concatenate([np.frombuffer(r.tokens, "<u4") for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)])
        assert ids.tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += len(r.tokens) // 4
        assert at <= 2048


def test_main_text_of_varied_pages(spark):
    article = "<h1>A &amp; B</h1><p>This is the first  paragraph of the story, and it is long enough to be one.<br>Next line.<p>Short."
    page = f'<html><head><title>T</title></head><body><nav><a href="/">Home</a></nav><article>{article}<script>var a="<p>";</script></article><footer>(c) Site</footer>'
    rows = [(1, "u", page, "x"), (2, "u", None, "x"), (3, None, "", "x")]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert found[1] == "A & B\nThis is the first paragraph of the story, and it is long enough to be one. Next line.\nShort."
    assert found[2] == found[3] == ""


def test_content_model_holds_on_new_pages():
    from pulsegrid.llm.main_text import Forest, read_pages

    model = fit_content_model(labelled_pages())
    tree, _ = read_pages(labelled_pages(200, seed=77))
    chances, _ = Forest(tree).sum_product(model)
    right = [(c >= 0.5) == bool(y) for c, y, t in zip(chances, tree.labels, tree.texts) if t is not None]
    assert np.mean(right) > 0.97
    assert main_texts([], model) == []


def test_pseudonyms_keep_format_and_link_equal_values(spark):
    # invented personal data
    texts = ["card 4111 1111 1111 1111, born 1980-02-29, +1 (499) 555-6503", "4111 1111 1111 1111 / 1980-02-29 / ann@x.com / 10.0.0.255", "4111111111111112 99.99.2020", None, ""]
    found = [r.text for r in pseudonymise(documents(spark, texts), "key").orderBy("doc_id").collect()]
    card = re.search(r"\d{4} \d{4} \d{4} \d{4}", found[0])[0]
    digits = [int(c) for c in card if c != " "][::-1]
    assert sum(digits[::2]) + sum(d * 2 // 10 + d * 2 % 10 for d in digits[1::2]) in range(0, 200, 10)
    assert card in found[1] and card != "4111 1111 1111 1111"
    assert re.search(r"19\d\d-\d\d-\d\d", found[0])[0] in found[1] and "1980-02-29" not in found[0]
    assert "555-6503" not in found[0] and "ann@x.com" not in found[1] and "10.0.0.255" not in found[1]
    assert found[2:] == texts[2:]
    moved = spark.range(36525).select(permuted(F.col("id"), F.lit(75), F.lit(487), "key", F.lit("date")).alias("p"))
    assert moved.agg(F.countDistinct("p"), F.min("p"), F.max("p")).first()[:] == (36525, 0, 36524)


def test_quality_shrinks_small_sites_and_reads_words(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices("good fine clear plain".split() if i % 2 else "junk spam click win".split(), k=12)), "en", f"h{i % 3}") for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None, None, None), (901, None, "en", "h1")], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(200)], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r for r in score_quality(docs, labels).collect()}
    assert all((found[i].quality > 0.5) == bool(i % 2) for i in range(200, 300))
    assert len(found) == 302 and 0.3 < found[900].quality < 0.7 and found[901].quality == pytest.approx(found[901].quality_site)


@pytest.mark.parametrize(("before", "after"), [
    ("", " 123"), ("", " 12/27"), ("", "-123"), ("", " 97.51.17.173"), ("", " 555 123 4567"), ("7 ", ""), ("123 ", " 123 12/27")])
def test_cards_are_replaced_beside_other_numbers(spark, before, after):
    # invented card numbers
    cards = ["4111 1111 1111 1111", "4111111111111111", "4111-1111-1111-1111", "3782 822463 10005"]
    texts = [text for card in cards for text in (f"card {card}.", f"card {before}{card}{after}.")]
    found = [r.text for r in pseudonymise(documents(spark, texts), "key").orderBy("doc_id").collect()]
    for card, alone, beside in zip(cards, found[::2], found[1::2]):
        assert card not in alone and alone[5:-1] in beside
        assert "97.51.17.173" not in beside and "123 4567" not in beside


def test_cards_of_nineteen_digits_are_replaced_whole(spark):
    # an invented card number
    texts = ["6200 0000 0000 0001 008", "6200 0000 0000 0001 008 12/27"]
    found = [r.text for r in pseudonymise(documents(spark, texts), "key").orderBy("doc_id").collect()]
    assert found[0] != texts[0] and found[1] == found[0] + " 12/27"


@pytest.mark.parametrize("width", [19, 64, 76])
@pytest.mark.parametrize("end", ["\n", "\r\n", "\n  "])
@pytest.mark.parametrize("pack", [bytes, zlib.compress])
def test_secrets_are_found_in_wrapped_base64(width, end, pack):
    rng = random.Random(3)
    filler = "".join(rng.choices("é zwq,", k=90))
    run = base64.b64encode(pack(f"{filler} {SECRET} {filler}".encode())).decode()
    text = "é start\n" + end.join(run[i:i + width] for i in range(0, len(run), width)) + "\nend"
    secret = SECRET.rstrip('"')
    first = len(f"{filler} ".encode())
    low, high = (first * 4 // 3, -(-(first + len(secret)) * 4 // 3)) if pack is bytes else (0, len(run))
    start, stop = (8 + i + i // width * len(end) for i in (low, high - 1))
    assert ("assign", start, stop + 1, 1) in find_spans(text)
    left = redact(text)
    assert left.startswith("é start\n") and left.endswith("\nend") and text[start:stop + 1] not in left


@pytest.mark.parametrize("head", [
    "<head><title>T</title><body>", "<head><title>T</title><meta charset=utf-8>", "<head><noscript><img src=x></noscript><script>var a='<p>';</script><body>",
    "<head><title>A <b>bold</b> title</title></head><body>", "<head><noscript><style>p{}</style></head><body>"])
def test_main_text_of_pages_that_leave_out_the_end_of_the_head(head):
    model = fit_content_model(labelled_pages())
    body = "<article><h1>A story</h1><p>This is the first paragraph of the story, and it is long enough to be one.</p></article>"
    assert main_texts([f"<html>{head}{body}"], model) == ["A story\nThis is the first paragraph of the story, and it is long enough to be one."]


def test_corpus_keeps_texts_whose_id_is_null_or_repeated(spark):
    from corpus_pipeline import drop_near_duplicates

    long = " ".join(f"w{i}" for i in range(60))
    texts = [(None, "one text of its own"), (None, "another text of its own"), (5, long), (4, long + " end"), (None, long), (4, "a different text under id four"), (None, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(str, found)) == sorted(str(r) for i, r in enumerate(docs.collect()) if i not in (2, 4))


def test_copies_of_one_text_do_not_fill_the_quality_sample(spark, monkeypatch):
    from pulsegrid.llm import quality

    monkeypatch.setattr(quality, "SAMPLE_DOCUMENTS", 100)
    texts = spark.range(200).selectExpr("id as doc_id", "concat(if(id % 2 = 0, 'good fine clear plain', 'junk spam click win'), ' n', id) as text", "1 - id % 2 as quality", "0 as toxic")
    first = texts.orderBy(F.xxhash64(F.col("text").cast("binary"))).first()
    copies = spark.range(1000, 1200).select(F.col("id").alias("doc_id"), F.lit(first.text).alias("text"), F.lit(first.quality).alias("quality"), F.lit(0).alias("toxic"))
    _, weights = quality.learn_evidence(texts.unionByName(copies))
    assert weights[0].any()  # both labels are in the sample


def test_number_signs_are_no_letters():
    from pulsegrid.llm.language_id import has_letter

    assert not has_letter("½ ² ② 12 _ …") and has_letter("½ é") and has_letter("日")


def test_long_dotted_address_is_one_value(spark):
    """A made-up address of a megabyte."""
    from pulsegrid.llm.pseudonyms import EMAIL

    text = "to someone@" + "ab." * 300_000 + "com now"
    assert spark.createDataFrame([(text,)], "t string").selectExpr(f"length(regexp_extract(t, r'{EMAIL}', 0)) as n").first().n == len(text) - 7


def test_unpacked_text_is_read_piece_by_piece():
    """A made-up secret behind 200 MB of blanks, packed into a short text."""
    import base64
    import tracemalloc
    import zlib

    from pulsegrid.llm.secret_scan import find_spans

    packer = zlib.compressobj()
    data = b"".join([packer.compress(b" " * (1 << 20)) for _ in range(200)] + [packer.compress(b"password=abcdefgh12345678 "), packer.flush()])
    text = "see " + base64.b64encode(data).decode() + " end"
    tracemalloc.start()
    spans = find_spans(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert {kind for kind, start, end, depth in spans if depth} == {"assign"} and peak < 150_000_000
