"""Personal data, licences, page texts and URL rules on made-up rows."""

from __future__ import annotations

from reelscope.llm import html_text, licenses, pii, url_filter


def _spans(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [[(s["kind"], s["start"], s["end"]) for s in r["pii_spans"]] for r in pii.find_personal_data(docs).orderBy("doc_id").collect()]


def test_personal_data_spans(spark):
    # Invented addresses and numbers; the card and account numbers are the usual public examples.
    assert _spans(spark, [
        None, "", "é a.b@c.d_e@f.gh!", "1.2.3.4.5.6.7.300 001.2.3.4", "4111 1111 1111 1111, 4111 1111 1111 1112",
        "+1 (017) 555-7713 +12", "IBAN GB82 WEST 1234 5698 7654 32.", 'token = "0a1b2c3d4e5f60718293a4b5"', "call 555 123 4567",
    ]) == [[], [], [("email", 2, 9), ("email", 9, 16)], [("ip", 0, 7), ("ip", 18, 27)], [("card", 0, 19)],
           [("phone", 0, 17)], [("iban", 5, 32)], [("secret", 9, 33)], [("local_phone", 5, 17)]]


def test_context_before_and_in_earlier_matches(spark):
    # Invented numbers and an invented key.
    assert _spans(spark, [
        "Phone: 030 123 4567, 030 765 4321", "AWS_SECRET_ACCESS_TOKEN=0a1b2c3d4e5f60718293a4b5",
        "Phone: 030 123 4567, and much later on in the same text 030 765 4321",
    ]) == [[("local_phone", 7, 19), ("local_phone", 21, 33)], [("secret", 24, 48)], [("local_phone", 7, 19)]]


def test_long_runs_and_masks(spark):
    texts = ["7" * 200_000, "a" * 300_000, "a.b@c.de " * 300, None, "mail x@y.zz or +1 (017) 555-7713"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, pii_spans int")
    masked = pii.mask_personal_data(docs).orderBy("doc_id").collect()
    assert [r["text"] for r in masked] == [*texts[:2], "<EMAIL> " * 300, None, "mail <EMAIL> or <PHONE>"]
    assert masked[0].asDict().keys() == {"doc_id", "text", "pii_spans"}


def test_licence_statements(spark):
    texts = [None, "", "word", "Text.\nreleased under the MIT license", "Licensed under the Apache License,\nVersion 2.0.",
             "The license of this film is old."]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, licenses string")
    found = licenses.find_licenses(spark, docs).orderBy("doc_id").collect()
    assert [[x["license"] for x in r["licenses"]] for r in found] == [[], [], [], ["MIT"], ["Apache-2.0"], []]


def test_page_text():
    page = """<html><head><title>No</title><script>var t="</p>";</script></head><body><nav><a href="/">Home</a></nav>
      <div class="ad">Buy, buy, buy</div><article><h1>Head &amp; tail</h1><p><b>One,<br>two<p>three   four</p><aside>no</aside></article>
      <div id="comments"><p>A long, long, long comment, longer than all else on the page.</p></div><footer>no</footer>"""
    assert html_text.main_text(page) == "Head & tail One, two three four"
    assert html_text.main_text("<body><div><p>" + "Text, more text. " * 9 + "</p><p>End</p></div><div><a href=x>link link</a></div>") == (
        "Text, more text. " * 9 + "End")
    assert [html_text.main_text(p) for p in (None, "", "<", "<nav>x</nav>", "plain")] == ["", "", "<", "", "plain"]
    assert html_text.main_text("<p>" * 3000 + "deep") == "deep"


def test_page_text_in_wrappers_named_after_other_parts():
    text, comments = "Text, more text. " * 9 + "End.", '<div id="comments"><p>' + "A reader's long, long comment. " * 20 + "</p></div>"
    for name in ("elementor-widget-text-editor", "content has-sidebar", "page with-header", "no-comments", "widget"):
        page = f'<body><div class="{name}"><p>{text}</p></div><div class="sidebar"><p>Aside</p></div>{comments}</body>'
        assert html_text.main_text(page) == text
    parts = "".join(f'<div class="elementor-widget"><p>{text}</p></div>' for _ in range(3))
    assert html_text.main_text(f"<body><div>{parts}</div>{comments}</body>") == " ".join([text] * 3)
    for article in ("", "<p>Short</p>"):
        assert html_text.main_text(f'<div class="ad">{text}</div><article>{article}</article>') == article[3:-4]
    code = '<article><p>Code:</p><pre>a = 1 <span class="hljs-comment"># one</span> b</pre></article>'
    assert html_text.main_text(code) == "Code: a = 1 # one b"


def test_page_text_spread_over_sections():
    text, links = "Text, more text. " * 9 + "End.", '<div><a href="/">' + "link " * 30 + "</a></div>"
    sections = f"<section><div><p>{text}</p></div></section>" * 3
    assert html_text.main_text(f"<body>{links}<div>{sections}{links}</div></body>") == " ".join([text] * 3)
    body = f'<div><h1>Title</h1><p>Lead.</p><div><p>{text}</p><p>{text}</p></div><p><a href="/">More</a></p>{links}</div>'
    assert html_text.main_text(f"<body>{body}</body>") == f"Title Lead. {text} {text}"
    assert html_text.main_text(f"<body><div><h1>Title</h1></div><div><div><p>{text}</p></div></div></body>") == f"Title {text}"


def test_url_rules(spark):
    urls = ["http://A.Example.org/es/1?x", "https://example.org/en/12", "https://example.org/en/2#t", "http://x.com/fr/", "http://com/de/5",
            "http://x.net/", "http://x.org", None, "no scheme", "http://notexample.org/es/"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, Verdict string")
    found = url_filter.filter_urls(spark, pages).orderBy("page_id").collect()
    assert [(r["rule"], r["verdict"]) for r in found] == [
        ("example.org/es/", "block"), ("example.org/en/1", "block"), ("org/", "allow"), ("com/fr/", "allow"), ("com/de/", "block"),
        (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow"), ("org/", "allow")]
    assert (found[0]["host"], found[0]["path"], found[8]["host"], found[8]["path"]) == ("a.example.org", "/es/1", "", "")
