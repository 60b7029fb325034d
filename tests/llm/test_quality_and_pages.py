"""Quality rules and model, page text and page language."""

import random
import re
from collections import Counter

from pitchwire.llm import jobs, page_language, page_text, quality_model


def brute_counts(text):
    own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
    often, covered, seen, repeated = Counter(windows), set(), set(), 0
    for i, w in enumerate(windows):
        covered |= {i, i + 1, i + 2} if often[w] > 1 else set()
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    return len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered)


def test_quality_on_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    scores = jobs.quality_scores(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = scores.filter("held_out").join(labels, "doc_id").filter("quality IS NOT NULL").collect()
    good, bad = ([r["score"] for r in rows if r["quality"] == q] for q in (1, 0))
    ranked = sum((g > b) + 0.5 * (g == b) for g in good for b in bad) / (len(good) * len(bad))
    assert ranked > 0.95
    assert scores.count() == spark.read.parquet(f"{folder}/documents.parquet").count()


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, None), (None, "text")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert [r["score"] for r in quality_model.quality_scores(docs, quality_model.fitted(docs, labels)).collect()] == [0.5, 0.5]


PAGE = """<html lang=en><head><title>T</title><style>p{}</style></head><body><div class="menu"><ul><li><a href="/">Home</a></li></ul></div>
<div class="content"><h1>A  title</h1><p>One &amp; two<br>three, a long enough sentence about the weather in spring.<p>Four <b>five</b>.</p></div>
<div class="comments"><p>I do not agree with any of this.</p></div><footer>Copyright</footer>"""


def test_main_text(spark):
    model = page_text.trained_model()
    assert page_text.main_text(PAGE, model) == "A title\nOne & two three, a long enough sentence about the weather in spring.\nFour five."
    assert page_text.main_text("", model) == ""
    pages = spark.createDataFrame([(1, None, None), (1, "u", "<p"), (None, "u", PAGE)], "page_id long, url string, html string")
    assert sorted(r["n_chars"] for r in page_text.page_texts(pages).collect())[:2] == [0, 0]
    assert page_text.page_texts(pages.limit(0)).count() == 0


def test_paragraphs_go_on_after_hidden_elements():
    model = page_text.trained_model()
    for tag in ("script", "style", "button", "svg", "noscript"):
        hidden = f"<{tag}>x</{tag}>" if tag in ("script", "style") else f"<{tag}><b>x</b><p>y</p></{tag}>"
        assert page_text.main_text(PAGE.replace("weather in", f"weather {hidden}in"), model) == page_text.main_text(PAGE, model), tag
    assert page_text.main_text(PAGE.replace("Four", "Four<button>more"), model).endswith("in spring.\nFour")  # never closed: hidden to the end of its block


def test_beliefs_equal_enumeration():
    model, page = page_text.trained_model(), page_text.Page("<body><div><p>one</p><p>two</p></div><nav>three</nav>")
    content, _ = model.beliefs(page)
    n, total, marginal = len(page.elements), 0.0, [0.0] * len(page.elements)
    for state in range(1 << n):
        label = [state >> i & 1 for i in range(n)]
        weight = sum(sum(model.own.get(f, 0.0) for f in page_text._evidence(e)) for e, x in zip(page.elements, label) if x)
        weight = 2.718281828459045 ** (weight + sum(model.pair[label[e.parent]][label[i]] for i, e in enumerate(page.elements) if i))
        total += weight
        marginal = [m + weight * x for m, x in zip(marginal, label)]
    assert all(abs(m / total - c) < 1e-6 for m, c in zip(marginal, content))


def test_page_language(spark):
    texts = {"en": "the weather in the north is fine and the sea is calm", "de": "das wetter im norden ist schön und die see ist ruhig"}
    docs = spark.createDataFrame([(t, lang) for lang, t in texts.items()], "text string, lang string")
    pages = [(i, f"https://{lang}.example.org/{i}", f"<html lang='{lang}'><p>{texts[lang]}</p>") for i, lang in enumerate(["en", "de"] * 5)]
    pages += [(10, "https://de.example.org/x", None), (None, None, "<p>the sea is calm</p>")]
    rows = page_language.page_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), docs).collect()
    found = {r["page_id"]: r["lang"] for r in rows}
    assert len(rows) == 12 and found[10] == "de" and found[None] == "en" and all(found[i] == ["en", "de"][i % 2] for i in range(10))
    none = page_language.page_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), docs.limit(0)).collect()
    assert len(none) == 12 and {r["lang"] for r in none} == {None}


def test_languages_of_long_and_rare_texts(spark):
    words = {f"l{i}": [f"{a}{b}{i}" for a in "bdfgk" for b in "aeiou"] for i in range(12)}
    rng = random.Random(6)
    write = lambda lang, n: " ".join(rng.choice(words[lang]) for _ in range(n))
    docs = spark.createDataFrame([(write(lang, 30_000 if lang == "l3" else 200), lang) for lang in words], "text string, lang string")
    pages = spark.createDataFrame([(i, f"https://h{i}.org", f"<p>{write(lang, 40)}") for i, lang in enumerate(words)], "page_id long, url string, html string")
    assert {r["page_id"]: r["lang"] for r in page_language.page_languages(pages, docs).collect()} == dict(enumerate(words))
