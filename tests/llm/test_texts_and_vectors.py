"""Languages, personal data, web pages, vectors, and the pipeline of documents."""

import random
import string
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from salesmart.llm import language, main_text, personal_data, vector_search
from tests.llm.rows import documents


def test_held_out_languages(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("lang is not null and text rlike '[a-z]'")
    languages = language.learn_languages(docs.where("doc_id % 3 > 0"))
    found = language.identify_languages(docs.where("doc_id % 3 = 0"), languages)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_texts_without_a_language(spark):
    docs = documents(spark, [None, "", "12 !", "the cat"]).withColumn("lang", F.lit("en"))
    languages = language.learn_languages(docs)
    found = {r.doc_id: (r.lang_pred, r.score > 0) for r in language.identify_languages(docs, languages).where("doc_id is not null").collect()}
    assert found == {1: ("und", False), 2: ("und", False), 3: ("und", False), 4: ("en", True)}
    nothing = language.learn_languages(docs.limit(0))
    assert {r.lang_pred for r in language.identify_languages(docs, nothing).collect()} == {"und"}


def test_personal_data(spark):
    # All of this data is made up.
    text = "Mail a.b@mail.example.com, card 4111 1111 1111 1111, not 4111 1111 1111 1112; call +1 (227) 555-6608 or phone 030 1234567. From 10.0.0.255 and 10.0.0.256, account DE89 3704 0044 0532 0130 00."
    checked, spans = personal_data.all_spans(text)
    assert [(s.kind, text[s.start : s.end]) for s in checked] == [
        ("email", "a.b@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (227) 555-6608"),
    ]
    assert {text[s.start : s.end] for s in set(spans) - set(checked)} == {"030 1234567", "DE89 3704 0044 0532 0130 00"}
    docs = documents(spark, [text, None, "", "clean text 2024-01-01"])
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert "<email>, card <card>, not" in texts[1] and (texts[2], texts[3], texts[4]) == (None, "", "clean text 2024-01-01")
    assert personal_data.find_personal_data(documents(spark, [])).count() == 0


def test_counting_letters_takes_little_memory():
    rng = random.Random(4)
    texts = ["".join(rng.choices(string.ascii_lowercase, k=20_000)) for _ in range(300)]
    batch = pa.RecordBatch.from_pydict({"text": texts, "lang": [f"l{k % 2}" for k in range(300)]})
    language.triple_counts("first use builds the tables")
    tracemalloc.start()
    counts = language.triples_by_language(batch)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # A text without spaces has as many triples as letters.
    assert {lang: int(found[1].sum()) for lang, found in counts.items()} == {"l0": 150 * 20_000, "l1": 150 * 20_000}
    assert peak < 40e6


def test_pipeline_labels_documents_without_a_language(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, "the dog and the cat", None), (4, "die Katze und der Hund", "en"), (5, "12 !", None)]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert {r.doc_id: r.lang for r in kept.collect()} == {1: "en", 2: "de", 3: "en", 4: "en"}


def page(body, notice="Read our newsletter", n=0):
    return f"<html><head><title>T {n}</title></head><body><nav><a href='/'>Home</a></nav><div>{notice}</div>{body}<div class='user-comments'>me too {n}</div><footer>f</footer></body></html>"


def test_main_text_of_pages(spark):
    plain = {k: page(f"<div id=t{k}><h1>Title {k}</h1><p>Some <b>te</b>xt &amp; more&nbsp;{k}<br>line<script>if (a<b) x('</p>')</script></div>", n=k) for k in range(5)}
    article = page("<article><h1>A &lt; b</h1><p>One\n two<aside>no</aside><form>no</form><p>three<!-- no --></article>")
    rows = [(k, f"https://x.example/{k}", html) for k, html in plain.items()] + [(7, "https://x.example/7", article), (7, "https://x.example/7", article), (8, None, None), (9, "junk", ""), (10, "https://alone.example/", plain[1]), (11, "https://x.example/", "a < b <p <i>c")]
    pages = spark.createDataFrame([(*r, "t") for r in rows], "page_id long, url string, html string, template string").drop("template")
    found = main_text.extract_main_text(pages)
    texts = {r.page_id: r.text for r in found.collect()}
    assert found.count() == len(rows)
    assert [texts[k] for k in range(5)] == [f"Title {k} Some text & more {k} line" for k in range(5)]
    assert texts[7] == "A < b One two three" and texts[8] == texts[9] == "" and texts[11].endswith("c")
    assert texts[10] == "Read our newsletter Title 1 Some text & more 1 line"  # no other page tells the notice apart
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_nearest_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD", 16)
    monkeypatch.setattr(vector_search, "TURN", 2)
    rng = np.random.default_rng(1)
    rows = [(k, [float(x) for x in rng.normal(0, 0.2, 6).round(1)]) for k in range(150)]
    rows += [rows[0], rows[3], (None, rows[1][1]), (200, None), (201, [1.0, None]), (202, [float("nan")] * 6), (203, []), (204, [0.5])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("label", F.lit("x"))
    got = [tuple(r) for r in vector_search.nearest(table, F.col("vec_id") % 3 == 0, k=4).collect()]
    valid = [(i, np.floor(64 * np.array((v + [0.0] * 6)[:6], np.float32).astype(float))) for i, v in rows if i is not None and v is not None and all(x is not None and x == x for x in v)]
    expected = Counter()
    for a, (i, v) in enumerate(valid):
        if i % 3 == 0:
            best = sorted((-int(v @ w), j) for b, (j, w) in enumerate(valid) if a != b)[:4]
            expected.update((i, rank, j, -score) for rank, (score, j) in enumerate(best, 1))
    assert Counter(got) == expected
    assert vector_search.nearest(table.limit(0), F.lit(True)).count() == 0


def test_pipeline_keeps_the_columns_and_clean_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.columns
    ids = corpus_pipeline.run(spark, folder)
    assert 0.8 * docs.count() < ids.count() < docs.count()
    assert {r.doc_id for r in ids.collect()} == {r.doc_id for r in kept.collect()}


def extracted(spark, pages):
    rows = [(k, f"https://site.example/{k}", html) for k, html in enumerate(pages)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.text for r in found.orderBy("page_id").collect()]


def test_template_decides_inside_articles_too(spark):
    posts = [f"<body><article class='post tag-{'abcde'[k]}'><h1>Title {k}</h1><p>Story {k}</p><div class=x>Printed in every post</div></article></body>" for k in range(5)]
    teaser = "<body><div><p>A story of its own</p></div><article>One teaser</article></body>"
    assert extracted(spark, [*posts, teaser]) == [f"Title {k} Story {k}" for k in range(5)] + ["A story of its own One teaser"]
    copies = [f"<body><article><h1>Same</h1><p>One</p><p>Two</p><p>Three</p><p>{k}</p></article></body>" for k in range(4)]
    assert extracted(spark, copies) == [f"Same One Two Three {k}" for k in range(4)]
    assert main_text.main_text(f"<div>Menu</div>{copies[0]}") == "Same One Two Three 0"


def test_names_of_wrappers_do_not_drop_their_text():
    for wrapper in ("body class='has-sidebar sidebar'", "main id=comments", "article class='post comments-open'", "div class='content-sidebar-wrap no-ads'", "section class='elementor-widget-text'"):
        assert main_text.main_text(f"<{wrapper}><p>Story</p><div class='ad'>Buy</div><div id='comments-list'>me too</div></{wrapper.split()[0]}>") == "Story"


def test_head_may_lack_its_end_tag():
    for start in ("<body>", "<div>", "<p>", "<b>", ""):
        assert main_text.main_text(f"<html><head><meta charset=utf-8>\n<title>T</title><link rel=icon href=i>{start}Story<p>More") == "Story More"
    assert main_text.main_text("<head><title>T</title></head><body><header>Top</header><p>Story") == "Story"
