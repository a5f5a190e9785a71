"""Text operators on small made-up tables, against brute force, round trips and public libraries."""

from __future__ import annotations

import base64
import collections
import hashlib
import math
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tripcast.llm import (bpe, decontamination, language_id, language_model, main_text,
                          quality_model, quality_rules, repeated_spans, shingle_join, warc)
from tripcast.session import work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, id string, text_key int, kept string"


def sentence(seed: int, words: int) -> str:
    source = random.Random(seed)
    return " ".join("".join(source.choices("abcdefghij", k=source.randint(3, 8)))
                    for _ in range(words))


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, null and empty texts, repeated and missing ids, and one long text."""
    base = sentence(1, 120).split()
    near = base[:60] + ["changed"] + base[61:]
    return [(1, " ".join(base)), (2, " ".join(near)), (3, " ".join(base).upper()), (4, None),
            (5, ""), (6, " \t\n"), (7, "one two"), (8, "one two"), (8, "one two"),
            (9, sentence(2, 20_000)), (None, sentence(3, 80)), (10, "né à Paris, 日本語 \x00 " * 60),
            (11, "the same words " * 90), (12, sentence(4, 100) + "\n" + " ".join(base[:100]))]


@pytest.fixture(scope="module")
def docs(spark):
    # The extra columns have names that the operators use for their own.
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in odd_texts()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_shingle_join_finds_every_link(spark, docs, none):
    source = random.Random(8)
    rows = [(i, t) for i, t in odd_texts() if i != 8]
    for group in range(25):
        words = sentence(100 + group, source.choice([6, 12, 25, 60, 200])).split()
        for copy in range(6):
            words = words[:]
            for _ in range(max(1, len(words) // 90)):
                words[source.randrange(len(words))] = f"w{source.random()}"
            rows.append((1000 + group * 10 + copy, " ".join(words)))
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    sets = [shingles(t, 3) for _, t in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 90 * len(a | b) and root[i] != root[j]:
                root = [root[j] if r == root[i] else r for r in root]
    least = {}
    for (i, _), r in zip(rows, root):
        if i is not None:
            least[r] = min(i, least.get(r, i))
    expected = {(i, len(s), least.get(r)) for (i, _), s, r in zip(rows, sets, root)}
    found = shingle_join.link_documents(table).select("id", "n_shingles", "component_id").collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(rows)
    assert len({c for _, _, c in expected}) < len(rows) - 20
    assert shingle_join.link_documents(docs).count() == len(odd_texts())
    assert shingle_join.link_documents(none).count() == 0


def test_one_document_of_each_group_stays(docs, none):
    kept = shingle_join.one_per_group(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(ids, key=str) == sorted([1, 4, 5, 6, 7, 9, None, 10, 11, 12], key=str)
    assert shingle_join.one_per_group(none).count() == 0


def test_short_near_copies_are_never_missed(spark):
    # Two texts of n and n - 1 words share all but one of their n - 4 shingles.
    texts = [sentence(1000 + i, 9 + i % 6) for i in range(60)]
    rows = [row for i, t in enumerate(texts) for row in ((i, t), (100 + i, t.rpartition(" ")[0]))]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    assert sorted(r.doc_id for r in shingle_join.one_per_group(table).collect()) == list(range(60))


def test_encoding_equals_the_public_library(docs, none):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    odd = ["<|endoftext|>hi <|startoftext|>", "ΟΔΟΣ İ ǅ ẞ", "don't WE'LL 12½", "a" * 3000, "x\x85y\x1cz",
           *(t or "" for _, t in odd_texts())]
    expected = [library.encode(t, add_special_tokens=False).ids for t in odd]
    assert bpe.WordEncoder(path).encode(odd).to_pylist() == expected
    coded = bpe.decode_ids(bpe.encode_texts(docs, path), path)
    for row in coded.collect():
        assert row.decoded == library.decode(row.token_ids, skip_special_tokens=False)
        assert row.id == "x"
    assert bpe.decode_ids(bpe.encode_texts(none, path), path).count() == 0


def test_words_without_spaces_encode_like_the_public_library():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    source = random.Random(5)
    texts = ["a" * n for n in (63, 64, 65, 66, 129, 1000)] + ["".join(source.choices(parts, k=n))
             for parts in ("acgt", "aab", ["the", "ing", "s", "ss", "日本"]) for n in (40, 700, 5000)]
    library = tokenizers.Tokenizer.from_file(path)
    library.no_truncation()
    expected = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert bpe.WordEncoder(path).encode(texts).to_pylist() == expected


def test_likelihood_counts_all_training_tokens(spark, docs, none):
    learn = F.col("doc_id") != 12
    rows = language_model.score_texts(docs, learn).collect()
    texts = collections.Counter((i, t) for i, t in odd_texts())
    tokens = lambda t: [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None]
    counts = collections.Counter(w for (i, t), n in texts.items() if i not in (12, None)
                                 for w in tokens(t) * n)
    total = sum(counts.values())
    expected = sorted((str(i), len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), round(sum(
        math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens(t)), 6))
        for i, t in odd_texts())
    assert expected == sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 6))
                              for r in rows)
    assert {r.train_tokens for r in rows} == {total}
    assert language_model.score_texts(none, learn).count() == 0
    held_out = next(r for r in rows if r.doc_id == 12)
    assert held_out.held_out and held_out.score > held_out.base_score


def test_archives_hold_every_page(spark, none):
    pages = [(5, "http://a/ b\n", "<p>same</p>"), (2, None, "<p>same</p>"), (2, "u", "<p>same</p>"),
             (3, "http://é", None), (4, "u", ""), (9, "u", "long é" * 9000), (None, "u", "<p>same</p>")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = work_dir(spark, "test-archives")
    warc.write_archives(table, folder)
    found = warc.read_archives(spark, folder).collect()
    first = {"<p>same</p>": 2, "": 3, "long é" * 9000: 9}
    expected = []
    for i, _, page in pages:
        payload, origin = (page or "").encode(), first[page or ""]
        code = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        own = i == origin
        expected.append((str(i), "response" if own else "revisit", code, len(payload),
                         None if own else origin, payload if own else None))
    order = lambda rows: sorted(rows, key=lambda r: tuple(map(str, r)))
    assert order(expected) == order(
        (str(r.page_id), r.record_type, r.payload_digest, r.payload_bytes, r.refers_to,
         None if r.payload is None else bytes(r.payload)) for r in found)


def test_archives_are_cut_at_their_limit():
    records = [warc.record(i, "u", os.urandom(300), "X", None, "2024-01-01T00:00:00Z") for i in range(50)]
    parts = list(warc.archives(iter(records), limit=5000))
    assert len(parts) > 4 and max(map(len, parts)) < 8000
    ids = [head["WARC-Record-ID"] for part in parts for head, _ in warc.read_records(part)]
    assert ids == [f"<{warc.ID_PREFIX}{i}>" for i in range(50)]
    assert list(warc.archives(iter([]))) == []


@pytest.mark.parametrize("stored", [b"<p>sAme</p>", b"<p>same</p> "])
def test_archives_with_a_wrong_payload_fail(spark, tmp_path, stored):
    # The payload is altered on purpose after its digest and length were taken.
    payload = b"<p>same</p>"
    code = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    whole = warc.record(1, "u", payload, code, None, "2024-01-01T00:00:00Z")
    head, _, block = whole.partition(b"\r\n\r\n")
    block = block.replace(payload, stored)
    head = head.rpartition(b" ")[0] + f" {len(block) - 4}\r\n\r\n".encode()
    (tmp_path / "part-0").write_bytes(b"".join(warc.compress(iter([head + block]))))
    with pytest.raises(Exception, match="differs from its headers"):
        warc.read_archives(spark, str(tmp_path), with_payload=False).collect()


def test_quality_statistics_and_rules(spark, docs, none):
    for row in quality_rules.with_statistics(docs).collect():
        words = WORD.findall(row.text or "")
        windows = list(zip(words, words[1:], words[2:]))
        times = collections.Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [x for x in (row.text or "").split("\n") if WORD.search(x)]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))
    good = [(i, sentence(i, 90), 1) for i in range(60)]
    bad = [(100 + i, sentence(i, 90).replace(" ", "## "), 0) for i in range(40)]
    table = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    rules = quality_rules.fit_rules(table.drop("quality"), table.drop("text"))
    judged = quality_rules.judge(table, rules).collect()
    assert all(r.kept == (r.quality == 1) for r in judged)
    assert all(r.base_failed for r in quality_rules.judge(docs, []).where("n_words < 50").collect())
    assert quality_rules.fit_rules(none, table.drop("text")) == []


def test_main_text_without_the_parts_beside_it(spark):
    page = ("<html><head><title>T</title><style>p{}</style></head><body><header>Site</header>"
            "<nav><a href='/'>Home</a></nav><div class='ad'>Buy, now.</div><article><h1>Head &amp; "
            "line</h1><p>First  part,\nwith <b>bold</b> text.<p>Second part &eacute;.</article>"
            "<section id=comments><p>I disagree, strongly.</p></section><form>Mail</form>"
            "<script>var a='<p>no</p>'</script><footer>&copy; us</footer></body></html>")
    table = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "plain < text"), (5, "<p")],
                                  "page_id long, html string")
    found = {r.page_id: r.text for r in main_text.extract_main_text(table).collect()}
    assert found[1] == "Head & line\nFirst part, with bold text.\nSecond part é."
    assert (found[2], found[3], found[4]) == ("", "", "plain < text")


def test_main_text_with_title_lists_and_tables():
    # The pages are made up for the test.
    long = "One, two, three; four: five. " * 12
    story = (f"<header><h1>A title</h1><div>By A. Writer</div></header><div><p>{long}</p><p>{long}</p>"
             "<ul><li>Salt<li><a href=/p>Pepper</a></ul></div><section><h2>Sizes</h2><table><tr><th>Cup"
             "<td>2 dl</table><blockquote>So be it</blockquote></section>")
    text = "\n".join(["A title", "By A. Writer", long.strip(), long.strip(), "Salt", "Pepper", "Sizes",
                      "Cup", "2 dl", "So be it"])
    links = "<div><ul><li><a href=/1>Start</a><li><a href=/2>Towns</a></ul></div>"
    unmarked = story.replace("header>", "div>")
    for page in (f"<article>{story}</article>", f"<main><article>{story}</article></main>",
                 f"<div>{unmarked}</div>"):
        assert main_text.main_text(f"<body>{links}{page}{links}</body>") == text, page


def test_main_text_inside_parts_named_like_those_beside_it():
    # The pages are made up for the test.
    text = "The first part of the story, told at some length.\nThe second part, told as well."
    story = "".join(f"<p>{line}</p>" for line in text.split("\n"))
    beside = ("<div class='site-footer'>About us.</div><div id=comments-area><article><p>I disagree."
              "</p></article></div><p class='ad-banner'>Buy, now.</p>")
    for start, end in [("<div class='content has-sidebar'>", "</div>"), ("<div id=no-comments>", "</div>"),
                       ("<div class='page widget'>", "</div>"), ("<form id=search>", "</form>"),
                       ("<div class=social><article>", "</article></div>"),
                       ("<main><div class=search>", "</div></main>")]:
        if start.startswith("<form"):
            start, end = start + "<main>", "</main>" + end
        for page in (start + story + end + beside, beside + start + story + beside + end):
            assert main_text.main_text(page) == text, page
    # A long discussion stays out when the article is marked.
    talk = f"<section class=comments>{story * 9}</section>"
    assert main_text.main_text(f"<article>{story}</article>{talk}") == text


def test_main_text_without_other_stories():
    # The pages are made up for the test.
    line = "The council met on Monday, and it agreed on a plan for the river."
    story = f"<p>{line}</p>" * 4
    text = "\n".join(["River plan", *[line] * 4])
    short = "<h2>Found</h2><p>A cat was found, after two days, in a tree.</p>"
    for page in (f"<h1>Daily News</h1><article><h1>River plan</h1>{story}</article><article>{short}</article>",
                 f"<main><article class=teaser>{short}</article><article><h1>River plan</h1>{story}</article></main>",
                 f"<article><h1>River plan</h1>{story}<article class=comment><p>I agree, fully.</p></article></article>",
                 f"<h1>River plan</h1><article>{story}</article>"):
        assert main_text.main_text(f"<body>{page}</body>") == text, page
    both = f"<article>{story}</article><article>{story}</article>"
    assert main_text.main_text(both).count(line) == 8
    assert main_text.main_text("<article class=teaser><p>All there is.</p></article>") == "All there is."


def test_language_and_quality_on_held_out_texts(spark, docs, none):
    known = spark.read.parquet(f"{tables_dir('sf0.01')}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    network = language_id.fit(known, ~held_out)
    pairs = known.where(held_out).join(language_id.identify(known, network), "doc_id")
    assert pairs.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.93
    odd = language_id.identify(docs, network).where("doc_id IN (4, 5, 6)").collect()
    assert {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}
    labels = spark.read.parquet(f"{tables_dir('sf0.01')}/labels.parquet")
    weights = quality_model.fit(known, labels, ~held_out)
    scored = labels.where(held_out).join(quality_model.score_quality(known, weights), "doc_id")
    right = ((F.col("score") >= 0.3) == (F.col("quality") == 1)).cast("int")
    assert scored.agg(F.avg(right)).first()[0] > 0.93
    assert all(0 <= r.score <= 1 for r in quality_model.score_quality(docs, weights).collect())
    assert language_id.identify(none, network).count() == 0
    assert quality_model.score_quality(none, quality_model.fit(none, labels, F.lit(True))).count() == 0


def test_repeated_strings_by_brute_force(spark, docs, none):
    length, rows = 30, [(i, t) for i, t in odd_texts() if i != 9]
    data = [(t or "").encode() for _, t in rows]
    times = collections.Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    expected = []
    for (i, _), text in zip(rows, data):
        gone = [False] * len(text)
        for at in range(len(text) - length + 1):
            if times[text[at:at + length]] > 1:
                gone[at:at + length] = [True] * length
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        left = bytes(b for b, g in zip(text, gone) if not g)
        expected.append((str(i), len(text), sum(gone), runs, hashlib.sha256(left).hexdigest()))
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = repeated_spans.repeated_bytes(table, length=length).collect()
    assert sorted(expected) == sorted((str(r[0]), *r[1:]) for r in found)
    assert repeated_spans.repeated_bytes(none).count() == 0
    cut = repeated_spans.without_repeated_spans(docs)
    assert cut.columns == docs.columns and cut.count() == docs.count()


def test_benchmark_items_inside_long_texts(spark, docs, none, monkeypatch):
    long_text = dict(odd_texts())[9].split()
    items = [(1, " ".join(long_text[9000:9040])), (2, sentence(77, 40)), (3, None), (4, ""),
             (5, " ".join(long_text[50:56])), (6, "one two"), (6, "one two"),
             (7, " ".join(long_text[100:130] + ["other"] * 3)), (8, " ".join(long_text[10:30] + ["q"] * 20))]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.leaked_items(docs, table).collect()}
    expected = {(i, j) for i, t in odd_texts() for j, q in items if shingles(q, 5)
                and len(shingles(q, 5) & shingles(t, 5)) >= 0.8 * len(shingles(q, 5))}
    assert found == expected and (9, 1) in found
    kept = decontamination.without_leaks(docs, table)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _ in odd_texts()} - {i for i, _ in expected}
    assert decontamination.leaked_items(docs, none.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
    assert decontamination.leaked_items(none, table).count() == 0
    # Several blocks of items give the same.
    monkeypatch.setattr(decontamination, "BLOCK_SHINGLES", 40)
    again = {(r.doc_id, r.item_id) for r in decontamination.leaked_items(docs, table).collect()}
    assert again == expected
    assert decontamination.without_leaks(docs, table).count() == kept.count()


