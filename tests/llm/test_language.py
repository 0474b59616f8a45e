"""Tests for language identification. The language samples, pages and URLs are synthetic."""

import pytest

from tallyhouse.llm import language, queries
from tallyhouse.llm.documents import read_table
from tests.llm.corpora import random_text, make_table, with_conflicting_columns

SYLLABLES = {
    "de": "sch ung ei keit ü",
    "en": "th ing er ly wh",
    "fr": "eau é oi que ment",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (0, random_text(lang, 2000, syllables), lang, "web", 0)
        for lang, syllables in SYLLABLES.items()
    ]
    rows += [(1, None, "en", None, 0), (2, "x", None, None, 0)]
    return language.fit_text_model(make_table(spark, "documents", rows))


def make_page(lang: str | None, num_words: int = 60, declared: str = "") -> str:
    return f"<html lang='{declared}'><p>{random_text(num_words, num_words, SYLLABLES[lang]) if lang else '404'}</p>"


def identify(spark, model, pages: list[tuple]) -> dict:
    pages_df = make_table(spark, "pages", [(n, *page) for n, page in enumerate(pages)])
    return {
        row.page_id: row
        for row in language.identify_languages(pages_df, model).collect()
    }


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(spark, model):
    cases = [
        ("https://a.french.example/long", make_page("de", declared="en"), "de"),
        ("https://user@A.French.example:8080/blank", make_page(None), "fr"),
        ("https://new.french.example/blank", make_page(None), "fr"),
        ("https://other.example/blank", make_page(None), "en"),
        ("https://never-seen.de/blank", make_page(None), "de"),
        ("https://another.example/blank", make_page(None, declared="FR-ca"), "fr"),
        (None, '<meta http-equiv="Content-Language" content="de, en">', "de"),
    ]
    crawl = [
        ("https://a.french.example/", make_page("fr", n, "fr")) for n in range(40, 60)
    ]
    crawl += [
        (f"https://site{n}.example/", make_page("en", n, "en")) for n in range(40, 80)
    ]
    predictions = identify(spark, model, [case[:2] for case in cases] + crawl)
    assert [predictions[n].lang for n in range(len(cases))] == [
        case[2] for case in cases
    ]
    assert predictions[0][2:] == (pytest.approx(1), "de", "en", "fr")


def test_confidence_matches_known_posterior(spark, model):
    predictions = identify(
        spark,
        model,
        [("http://x.example", make_page(None))]
        + [("http://x.example", make_page("fr", 500))] * 10,
    )
    assert predictions[0].confidence == pytest.approx((10 + 5 / 3) / 15)


def test_downweights_boilerplate_language_declaration(spark, model):
    crawl = [("http://x.example", make_page("fr", n, "en")) for n in range(40, 100)]
    assert (
        identify(
            spark, model, [("http://x.example", make_page(None, declared="en")), *crawl]
        )[0].lang
        == "fr"
    )


def test_handles_edge_case_rows(spark, model):
    rows = [
        (None, None, None),
        (1, "", ""),
        (1, "", ""),
        (2, "::/?#", "<<<a" * 50_000),
        (3, "x", make_page("fr", 200_000)),
    ]
    predictions = (
        language.identify_languages(
            with_conflicting_columns(make_table(spark, "pages", rows)), model
        )
        .orderBy("page_id")
        .collect()
    )
    assert [(row.page_id, row.lang) for row in predictions[:3]] == [
        (None, "de"),
        (1, "de"),
        (1, "de"),
    ]
    assert (
        predictions[0].confidence == pytest.approx(1 / 3)
        and predictions[4].lang == "fr"
    )
    assert (
        language.identify_languages(make_table(spark, "pages", []), model).collect()
        == []
    )
    untrained_model = language.fit_text_model(make_table(spark, "documents", []))
    assert (
        identify(spark, untrained_model, [("http://x.example", make_page("fr"))])[
            0
        ].lang
        == "und"
    )


def test_held_out_accuracy(spark, data_dir):
    docs_df = read_table(spark, data_dir, "documents")
    fitted_model = language.fit_text_model(docs_df.filter("doc_id % 2 = 0"))
    pages_df = docs_df.filter("doc_id % 2 = 1").selectExpr(
        "lang AS truth", "string(NULL) AS url", "text AS html"
    )
    assert (
        language.identify_languages(pages_df, fitted_model, "truth")
        .selectExpr("avg(int(lang = truth))")
        .first()[0]
        > 0.97
    )


def test_text_languages_query_covers_both_tables_and_matches_declared_languages(
    spark, data_dir
):
    predictions_df = queries.text_languages(spark, data_dir)
    doc_count, page_count, agreement_rate = predictions_df.selectExpr(
        "count(doc_id)", "count(page_id)", "avg(int(lang = declared_lang))"
    ).first()
    assert [doc_count, page_count] == [
        read_table(spark, data_dir, name).count() for name in ("documents", "pages")
    ]
    assert agreement_rate > 0.95
