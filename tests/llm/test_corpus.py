"""Corpus operators against brute force, round trips and reference libraries, on small rows made up for the tests."""

import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

import corpus_pipeline
from haulcast.llm import byte_bpe, fingerprints, near_duplicates, queries, repetition, source_mixing, web_pages
from haulcast.llm.chats import format_chats, read_turns, trained_text
from haulcast.llm.components import connected_components
from haulcast.llm.near_duplicates import near_duplicate_classes
from haulcast.llm.personal_data import CONFIRMED_KINDS, find_spans
from haulcast.llm.repeated_lines import remove_repeated_lines
from haulcast.llm.repeated_passages import repeated_passages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD_TEXTS = ["", None, " \n\t ", "one", "é x\x1c #", "a b c d", "w " * 3000, "x" * 200_000]


def prose(seed: int, n: int) -> list[str]:
    """Made-up words that hardly repeat."""
    chance = random.Random(seed)
    return ["".join(chance.choices("abcdeilnorst", k=6)) for _ in range(n)]


def rows(texts, source="s"):
    return [(i, text, "en", source, len(text or "")) for i, text in enumerate(texts)]


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    return Counter(tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4)))


def similarity(a, b):
    x, y = shingles(a), shingles(b)
    return sum((x & y).values()) / sum((x | y).values())


def test_fingerprints_estimate_similarity():
    words = prose(1, 400)
    left = [" ".join(words)] * 4
    right = [" ".join(words[: 100 * k] + prose(k, 400 - 100 * k)) for k in range(1, 5)]
    estimates = fingerprints.estimate_similarity(*(fingerprints.fingerprint_texts(pa.array(x)) for x in (left, right))).to_pylist()
    true = [len(shingles(a).keys() & shingles(b).keys()) / len(shingles(a).keys() | shingles(b).keys()) for a, b in zip(left, right, strict=True)]
    assert np.allclose(estimates, true, atol=0.1) and estimates[3] == 1
    odd = fingerprints.fingerprint_texts(pa.array(ODD_TEXTS)).to_pylist()
    assert odd[0] == odd[1] == odd[2] != odd[3] and len(set(map(len, odd))) == 1


def test_encoder_agrees_with_tiktoken():
    machine = byte_bpe.transducer(byte_bpe.read_ranks(queries.rank_path()))
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=machine.ranks, special_tokens={})
    chance = random.Random(5)
    texts = ["".join(chance.choices("abceinorst  aeéß'\n\t.,世界0x😀\x1c ", k=chance.randint(1, 60))) for _ in range(3000)]
    everything = ["".join(chr(c) for c in range(first, min(first + 97, 0x3000)) if not 0xD800 <= c < 0xE000) for first in range(0, 0x3000, 97)]
    texts += [x or "" for x in ODD_TEXTS] + everything + ["".join(chance.choices("abc", k=10_000)), " a" * 9000 + "b" * 70]
    for text, packed in zip(texts, byte_bpe.encode_texts(texts, machine), strict=True):
        ids = np.frombuffer(packed, "<u4")
        assert ids.tolist() == library.encode_ordinary(text)
        assert "".join(byte_bpe.decode_stream(ids, machine.tokens)) == text


def test_decoder_holds_back_unfinished_characters(monkeypatch):
    monkeypatch.setattr(byte_bpe, "TOKENS_PER_STEP", 1)
    tokens = {i: bytes([b]) for i, b in enumerate("é世".encode())}
    assert [x for x in byte_bpe.decode_stream(np.arange(5), tokens) if x] == ["é", "世"]


def test_chats_come_back_unchanged(spark):
    said = [r"</turn> <\/turn> <turn x>", "", None, "\n</turn>\n", "<<turn", r"\$1"]
    turns = [(1, i, "user" if i % 2 == 0 else "assistant", text, "x") for i, text in enumerate(said)] + [(None, 0, None, "a", "x"), (2, 0, "assistant", "b", "x")]
    chats = format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, segments string"))
    found = {r[0]: r for r in chats.select("conv_id", read_turns("formatted"), trained_text("segments"), "valid_order").collect()}
    assert [tuple(t) for t in found[1][1]] == [(t[2], t[3] or "") for t in turns[:6]]
    assert found[1][2] == "".join(text or "" for text in said[1::2])
    assert (found[1][3], found[2][3], found[None][3]) == (True, False, False)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert dict(map(tuple, found)) == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)} and len(found) == 51


def test_near_duplicates_match_all_pairs(spark):
    base = prose(2, 120)
    texts = [" ".join(base), " ".join([*base[:60], "new", *base[61:]]), " ".join(base), " ".join(prose(3, 120)), " ".join(base[:70]), *ODD_TEXTS]
    docs = spark.createDataFrame([*rows(texts), (None, "no id", "en", "s", 5)], SCHEMA)
    found = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(docs).collect()}
    assert similarity(texts[0], texts[1]) >= 0.8 > similarity(texts[0], texts[4])
    assert [found[i] for i in range(5)] == [0, 0, 0, 3, 4]
    assert found[5] == found[6] == 5 and found[None] is None and len(found) == len(texts) + 1


def test_weighted_signatures_are_unbiased():
    phrase = prose(4, 7)
    pairs = [(" ".join(phrase * a), " ".join(phrase * b)) for a in range(2, 12) for b in range(2, 12)]
    left, right = (near_duplicates.weighted_signatures(pa.array(x)) for x in zip(*pairs, strict=True))
    errors = (left == right).mean(axis=1) - [similarity(a, b) for a, b in pairs]
    assert abs(errors.mean()) < 0.03


def test_passages_inside_paragraphs_are_found(spark):
    passage = prose(6, 55)
    texts = [" ".join(prose(10 + i, 150) + (passage if i in (1, 3) else []) + prose(20 + i, 80)) for i in range(5)]
    twice = prose(9, 60)
    docs = spark.createDataFrame(rows([*texts, " ".join(twice + prose(8, 50) + twice), *ODD_TEXTS]), SCHEMA)
    found = repeated_passages(docs).collect()
    assert {(r["doc_id"], r["first_doc_id"], r["removed"]) for r in found} == {(1, 1, False), (3, 1, True)}
    assert all(texts[r["doc_id"]][r["start"] : r["end"]] in " ".join(passage) for r in found)


@pytest.mark.parametrize("size", [20, 51, 100, 300])
def test_copied_passages_are_covered_from_end_to_end(spark, size):
    passages = [prose(1000 + i, size) for i in range(20)]
    texts = [" ".join(prose(2000 + 2 * i + k, 70) + passage + prose(3000 + 2 * i + k, 90)) for k in range(2) for i, passage in enumerate(passages)]
    found = repeated_passages(spark.createDataFrame(rows(texts), SCHEMA)).collect()
    spans = sorted((r["doc_id"], texts[r["doc_id"]][r["start"] : r["end"]], r["first_doc_id"], r["removed"]) for r in found)
    assert spans == [(i + 20 * k, " ".join(passage), i, k == 1) for k in range(2) for i, passage in enumerate(passages)]


@pytest.mark.parametrize("size, edits", [(60, [30]), (100, [33, 66]), (300, [40, 90, 140, 200, 250])])
def test_edited_passages_are_found_whole(spark, size, edits):
    passages = [prose(4000 + i, size) for i in range(20)]
    edited = [["new" if k in edits else word for k, word in enumerate(passage)] for passage in passages]
    assert all(similarity(" ".join(a), " ".join(b)) >= 0.8 for a, b in zip(passages, edited, strict=True))
    texts = [" ".join(prose(5000 + i, 70) + passage + prose(6000 + i, 90)) for i, passage in enumerate([*passages, *edited])]
    found = repeated_passages(spark.createDataFrame(rows(texts), SCHEMA)).collect()
    spans = sorted((r["doc_id"], texts[r["doc_id"]][r["start"] : r["end"]], r["first_doc_id"]) for r in found)
    assert spans == [(i, " ".join(passage), i % 20) for i, passage in enumerate([*passages, *edited])]


@pytest.mark.parametrize("size", [20, 60])
def test_passages_are_found_if_the_first_document_holds_only_parts(spark, size):
    passages = [prose(7000 + i, size) for i in range(10)]
    # The first document says every ten words of the passages, but never twenty in a row.
    parts = [" ".join(passage[k : k + 10] + prose(7100 + 100 * i + k, 30)) for i, passage in enumerate(passages) for k in range(size - 9)]
    texts = [" ".join(parts), *(" ".join(prose(9000 + i, 70) + passage + prose(9100 + i, 90)) for i, passage in enumerate(passages * 3))]
    found = repeated_passages(spark.createDataFrame(rows(texts), SCHEMA)).collect()
    spans = sorted((r["doc_id"], texts[r["doc_id"]][r["start"] : r["end"]], r["first_doc_id"]) for r in found if r["removed"])
    assert spans == [(1 + i, " ".join(passages[i % 10]), 1 + i % 10) for i in range(10, 30)]
    assert {r["doc_id"] for r in found if not r["removed"]} >= set(range(1, 11))


def test_passages_keep_less_on_disk_than_the_texts(spark):
    folder = Path(spark.conf.get("spark.checkpoint.dir"))
    texts = [" ".join(prose(12000 + i, 300)) for i in range(400)] * 3
    docs = spark.createDataFrame(rows(texts), SCHEMA)

    def on_disk() -> int:
        return sum(file.stat().st_size for file in folder.rglob("*") if file.is_file())

    before = on_disk()
    assert repeated_passages(docs).select("doc_id").distinct().count() == 1200
    assert on_disk() - before < 0.5 * sum(map(len, texts))


def test_passages_of_documents_with_the_same_id_are_told_apart(spark):
    passage = " ".join(prose(14000, 40))
    texts = [" ".join(prose(14001 + i, 60)) + " " + passage for i in range(3)]
    docs = spark.createDataFrame([(i, text, "en", "s", len(text)) for i, text in zip((7, 7, None), texts, strict=True)], SCHEMA)
    found = repeated_passages(docs).collect()
    assert sorted((str(r["doc_id"]), r["first_doc_id"], r["removed"]) for r in found) == [("7", 7, False), ("7", 7, True), ("None", 7, True)]


def test_lines_are_cut_by_windows_of_three(spark):
    texts = ["a\nb\n\nc\nd", "x\na \nb\nc\nd\ny", "a\nb", "a\nb\nz", *ODD_TEXTS]
    out = remove_repeated_lines(spark.createDataFrame(rows(texts), SCHEMA).withColumnRenamed("lang", "n_lines")).collect()
    found = {r["doc_id"]: (r["text"], r["n_removed"]) for r in out}
    assert found[1] == ("x\ny", 4)
    assert all(found[i] == (text, 0) for i, text in enumerate(texts) if i != 1)


def test_repetition_matches_counted_windows():
    chance = random.Random(7)
    texts = [x or "" for x in ODD_TEXTS] + [" ".join(chance.choices("ab", k=chance.randint(0, 60))) + chance.choice(["", "\nq\nq"]) for _ in range(300)]
    for text, got in zip(texts, repetition.measure_texts(pa.array(texts)).to_pylist(), strict=True):
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(found[i : i + 8]) for i in range(len(found) - 7))
        covered = {i + k for i in range(len(found) - 7) if windows[tuple(found[i : i + 8])] > 1 for k in range(8)}
        assert (got["n_words"], got["word_chars"], got["n_repeat_words"]) == (len(found), sum(map(len, found)), len(covered))


def test_personal_data_spans():
    # All made up: reserved domains, test card and account numbers.
    text = "Mail a.b@example.com, 10.0.0.256 or 10.0.0.25, 4242 4242 4242 4242, +1 (555) 010-9999, GB82 WEST 1234 5698 7654 32, tel 555-010-1234."
    found = [(kind, text[start:end]) for kind, start, end, _ in find_spans(text)]
    assert found == [
        ("email", "a.b@example.com"),
        ("ip", "10.0.0.25"),
        ("card", "4242 4242 4242 4242"),
        ("phone", "+1 (555) 010-9999"),
        ("iban", "GB82 WEST 1234 5698 7654 32"),
        ("local_phone", "555-010-1234"),
    ]
    assert not find_spans("4242 4242 4242 4241 and 555-010-1234 alone") and set(CONFIRMED_KINDS) == {k for k, _ in found[:4]}
    assert not any(find_spans(x) for x in [*ODD_TEXTS, "1" * 100_000, "a@" * 50_000, "+1 " + " " * 50_000])


def test_targets_stop_at_three_times_a_source():
    assert source_mixing.share_targets({"a": 10, "b": 100, None: 90}) == {"a": 30, "b": pytest.approx(340 / 3), None: pytest.approx(170 / 3)}


def test_mix_comes_near_its_targets(spark):
    chance = random.Random(8)
    docs = [(i, "w " * int(chance.lognormvariate(4, 1)), "en", "abc"[min(2, i % 7)], 0) for i in range(600)] + [(None, None, None, None, None)]
    frame = spark.createDataFrame(docs, SCHEMA)
    first, again = (sorted((r["doc_id"] or -1, r["copies"]) for r in source_mixing.mix_sources(x).collect()) for x in (frame, frame.repartition(5)))
    assert first == again
    by_source = source_mixing.mix_sources(frame).filter("source IS NOT NULL").groupBy("source").agg({"target": "max"}).collect()
    taken = {r[0]: r[1] for r in source_mixing.mix_sources(frame).selectExpr("source", "size * copies AS taken").groupBy("source").sum("taken").collect()}
    assert all(abs(taken[r[0]] / r[1] - 1) < 0.02 for r in by_source)


def test_article_without_template(spark):
    def page(i, body):
        return (i, f"http://h.example/{i}", f"<nav>Home</nav><div>Same line</div><div>{body}</div><div class='cookie-notice'>Ok?</div><script>x='<p>'</script>", "x")

    plain = [page(i, f"Text&nbsp;{i} <b>b</b>old<br>&amp; more {i}") for i in range(6)]
    article = (9, None, "<header>H</header><article><header><h1>T</h1></header><p>a\n b<p>c<section id=comments>no</section></article><p>out", "x")
    pages = spark.createDataFrame([*plain, article, (10, "", None, "x"), (11, "", "", "x")], "page_id long, url string, html string, host string")
    found = {r["page_id"]: r["text"] for r in web_pages.extract_articles(pages).collect()}
    assert found == {i: f"Text {i} bold & more {i}" for i in range(6)} | {9: "T a b c", 10: "", 11: ""}


def article_texts(spark, pages):
    """Texts of made-up pages of one host, in order."""
    frame = spark.createDataFrame([(i, f"http://h.example/{i}", html) for i, html in enumerate(pages)], "page_id long, url string, html string")
    return [r["text"] for r in web_pages.extract_articles(frame).orderBy("page_id").collect()]


def test_template_inside_articles_is_dropped_but_copies_stay(spark):
    pages = [f"<body><article><p>Tell your friends</p><p>Story {min(i, 8)}</p><p>All rights kept</p></article></body>" for i in range(14)]
    assert article_texts(spark, pages) == [f"Story {min(i, 8)}" for i in range(14)]


def test_each_layout_has_its_template(spark):
    def page(i):
        kind = ("news", "shop", "forum")[i % 3]
        return f"<body><div class={kind}><p>Welcome to {kind}<p>Text {i}<p>More {kind}</div></body>"

    assert article_texts(spark, map(page, range(18))) == [f"Text {i}" for i in range(18)]


@pytest.mark.parametrize("start, end", [("<div class='layout with-sidebar'>", "</div>"), ("<form>", "</form>"), ("<div id=widget>", "</div>")])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_wrappers_keep_the_article(start, end, tag):
    page = f"{start}<div class=share>Share</div><{tag}><p>First part of the text<p>Second part</{tag}><div class=sidebar><p>Old</div>{end}"
    assert [text for _, text, _ in web_pages.read_page(page).blocks] == ["First part of the text", "Second part"]


def test_documents_with_missing_or_repeated_ids_are_kept(spark):
    texts = [" ".join(prose(7000 + i, 60)) for i in range(4)]
    docs = [(doc_id, text, "en", "s", len(text)) for doc_id, text in zip([None, None, 5, 5, None, 5], [*texts, texts[0], texts[2]], strict=True)]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(docs, SCHEMA), "").collect()
    assert sorted(r["text"] for r in kept) == sorted(texts)


@pytest.mark.parametrize("texts", [[], ODD_TEXTS, [" ".join(prose(i, 80)) for i in range(5)] * 2])
def test_pipeline_stages_take_odd_tables(spark, tmp_path, texts):
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, "").write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(os.path.join(tmp_path, str(number)))
    assert docs.columns == ["doc_id", "source", "ids", "n_tokens"]
    assert bool(docs.count()) == bool(texts and texts is not ODD_TEXTS)


@pytest.mark.parametrize(
    "part",
    [
        "<svg width='1'/>", "<title-card>Card</title-card>", "<h2 id='related-work'>Others</h2>", "<section id='search-algorithm'>Find</section>",
        "<p class='social-history'>Long ago</p>", "<div class='ad-hoc'>Quick</div>",
    ],
)
def test_names_with_other_meanings_stay_in_the_article(part):
    html = f"<article><p>Begin{part}<p>End<div class='related-posts'>More</div><div class='cookie notice'>Ok?</div></article>"
    assert " ".join(text for _, text, _ in web_pages.read_page(html).blocks) == " ".join(f"Begin {re.sub('<[^>]*>', '', part)} End".split())


def test_headings_that_articles_share_stay(spark):
    pages = [f"<article><h2>Introduction</h2><p>Text {i}</p><h2>Tell your friends</h2><p>Share now</p></article>" for i in range(10)]
    assert article_texts(spark, pages) == [f"Introduction Text {i}" for i in range(10)]


def test_columns_with_clashing_names_come_through(spark):
    names = ["_id", "_text_key", "whole", "chance", "others", "_unit", "block", "n_blocks"]
    docs = spark.createDataFrame([(1, "a\nb\nc", "s", *range(8)), (2, "a\nb\nc\nd", None, *range(8))], ["doc_id", "text", "source", *names])
    for found in (remove_repeated_lines(docs), source_mixing.mix_sources(docs)):
        assert found.columns[: len(docs.columns)] == docs.columns
        assert [tuple(r[n] for n in names) for r in found.collect()] == [tuple(range(8))] * 2


def test_weaker_personal_data_gives_way_to_confirmed(spark):
    # Made up: each local number stands inside a confirmed one.
    text = "call +1 555-010-1234, or 555-010-1234. " * 3000
    found = Counter(kind for kind, *_ in find_spans(text))
    assert found == {"phone": 3000, "local_phone": 3000}


def test_encoded_column_round_trip(spark):
    texts = [*ODD_TEXTS, *(" ".join(prose(i, 50)) for i in range(20))]
    docs = spark.createDataFrame(rows(texts), SCHEMA).repartition(3)
    encode, decode = (make(spark, queries.rank_path()) for make in (byte_bpe.encoder, byte_bpe.decoder))
    found = {r[0]: r[1] for r in docs.select("doc_id", decode(encode("text"))).collect()}
    assert found == {i: text or "" for i, text in enumerate(texts)}
