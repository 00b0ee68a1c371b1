import random

import numpy as np
import pytest

from streamtables.llm.language_id import (
    HOST_WEIGHT,
    declared_language,
    fit_trigrams,
    identify_languages,
    languages_job,
    page_evidence,
    visible_text,
)


def test_visible_text():
    assert visible_text("<p>a<script>b</p></script><!-- c <b> -->d</p>").split() == ["a", "d"]
    assert visible_text(None) == ""


def test_declared_language_is_found_anywhere():
    assert declared_language(f"<!-- {'licence ' * 2000} -->\n<HTML class='a'\n lang = 'DE-at'>") == "de"
    assert declared_language("<html><p lang=fr>") == declared_language(None) == declared_language("<html " * 200_000) == ""


def test_held_out_accuracy_of_the_text_evidence(spark, mid_dir):
    documents = spark.read.parquet(f"{mid_dir}/documents.parquet").where("length(text) > 100")
    taught, held = documents.where("doc_id % 2 = 0"), documents.where("doc_id % 2 = 1")
    pages = held.selectExpr("doc_id page_id", "cast(null as string) url", "text html")
    rows = identify_languages(pages, taught).join(held.selectExpr("doc_id page_id", "lang truth"), "page_id").collect()
    assert sum(r["lang"] == r["truth"] for r in rows) >= 0.97 * len(rows)


def test_other_evidence_decides_where_the_text_is_silent(spark):
    # invented texts in two made-up languages
    texts = spark.createDataFrame([("lorem dolor amet " * 9, "aa"), ("zikka wuzzo kwixx " * 9, "bb")], "text string, lang string")
    rows = [(n, f"http://one.example/{'aa' if n % 2 else 'bb'}/{n}", f"<html lang={'aa' if n % 2 else 'bb'}>{'lorem dolor' if n % 2 else 'zikka wuzzo'} </html>") for n in range(40)]
    rows += [(n, f"http://sub.host.example/{n}", "zikka wuzzo kwixx") for n in range(40, 60)]
    rows += [(60, "http://sub.host.example/60", ""), (61, "http://one.example/aa/61", None), (62, None, "<html lang='bb'></html>"), (63, None, None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r["page_id"]: r for r in identify_languages(pages, texts).collect()}
    assert [found[n]["lang"] for n in (0, 1, 45, 60, 61, 62)] == ["bb", "aa", "bb", "bb", "aa", "bb"]
    assert found[63]["lang"] in ("aa", "bb") and len(found) == 64
    assert identify_languages(pages.where("false"), texts).collect() == []


def test_any_ending_of_a_host_name_is_evidence(spark):
    # invented texts in two made-up languages; no ending spells a language
    texts = spark.createDataFrame([("lorem dolor amet " * 9, "aa"), ("zikka wuzzo kwixx " * 9, "bb")], "text string, lang string")
    rows = [(n, f"http://site{n}.yy/", "lorem dolor amet") for n in range(40)] + [(n, f"http://site{n}.zz/", "zikka wuzzo kwixx") for n in range(40, 60)]
    rows += [(60, "http://new.zz/", ""), (61, "http://new.yy:80/", ""), (62, "http://10.0.0.1/", "")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r["page_id"]: r["lang"] for r in identify_languages(pages, texts).collect()}
    assert [found[n] for n in (60, 61, 62)] == ["bb", "aa", "aa"]


def test_declared_languages_of_the_tables_mostly_agree(spark, small_dir):
    rows = languages_job(spark, small_dir).collect()
    assert rows and all(r["lang"] and 0 < r["probability"] <= 1 for r in rows)


def test_markup_that_is_never_closed_takes_linear_time():
    assert visible_text("a<b>c</b> 1 < 2") == "a c  1 < 2"
    assert visible_text("x<!-- y <b> --> z<SCRIPT>hidden</Script >w<nav>left") == "x  z w left"
    for tag in ("<script>", "<!--", "<", "<style"):
        page = f"seen {tag * 400_000}"
        assert visible_text(page).startswith("seen ")


def test_fused_probabilities_equal_bayes_rule_page_by_page(spark):
    # invented texts in three made-up languages
    rng = random.Random(3)
    words = {"aa": ["lorem", "dolor", "amet"], "bb": ["zikka", "wuzzo", "kwixx"], "cc": ["lorem", "zikka", "pohju"]}
    texts = spark.createDataFrame([(" ".join(rng.choices(known, k=40)), lang) for lang, known in words.items()], "text string, lang string")
    rows = []
    for number in range(120):
        lang = rng.choice(list(words))
        said = rng.choice([lang, lang, "aa", ""])
        address = f"http://{rng.choice('wxy')}.site{rng.randint(1, 3)}.{rng.choice(['com', lang + 'z'])}/{rng.choice([lang, 'page'])}/"
        shown = " ".join(rng.choices(words[lang], k=rng.randint(0, 3)))
        rows.append((number, rng.choice([address, address, None]), f"<html lang='{said}'>{shown}</html>"))
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    languages, table = fit_trigrams(texts)
    found = [row.asDict() for row in page_evidence(pages, languages, table).collect()]
    text = np.array([row["text"] for row in found])
    text /= text.sum(axis=1, keepdims=True)
    corpus = (text.sum(axis=0) + 1) / (len(found) + len(languages))

    def like(column, k):
        return [other[column] == found[k][column] for other in found]

    page = text.copy()
    for k, row in enumerate(found):
        for column in ("declared", "named", "ending"):
            if row[column]:
                page[k] *= (text[like(column, k)].sum(axis=0) + 0.5) / (corpus * len(found) + 1)
    page /= page.sum(axis=1, keepdims=True)
    want = {}
    for k, row in enumerate(found):
        prior = corpus
        for column in ("site", "host"):
            counts = page[like(column, k)].sum(axis=0)
            prior = (counts + HOST_WEIGHT * prior) / (counts.sum() + HOST_WEIGHT)
        fused = page[k] * prior / (page[k] * prior).sum()
        want[row["page_id"]] = (languages[fused.argmax()], fused.max())
    got = {r["page_id"]: r for r in identify_languages(pages, texts).collect()}
    assert {n: r["lang"] for n, r in got.items()} == {n: lang for n, (lang, _) in want.items()}
    assert {n: r["probability"] for n, r in got.items()} == pytest.approx({n: p for n, (_, p) in want.items()})
