"""Every stage of the corpus pipeline on odd documents: nulls, repeated rows, columns named like results, no rows."""

from __future__ import annotations

import pytest

import corpus_pipeline
from channelyst.plans.storage import new_run_folder

ENGLISH = "the cat sat on the mat and looked at the dog that was not there"
GERMAN = "die Katze sitzt auf der Matte und sieht nach dem Hund der nicht da ist"


@pytest.fixture(scope="module")
def folder(spark):
    """Documents and labels as a delivery holds them."""
    place = new_run_folder(spark, "delivery")
    rows = [(k, f"{(ENGLISH, GERMAN)[k % 2]} {k}\nsaid by all of them", ("en", "de")[k % 2]) for k in range(40)]
    rows += [(40, None, None), (41, "", "en"), (42, " 123 ", "en"), (43, ENGLISH.upper() + " 0\nand one more line of its own", None),
             (0, rows[0][1], "en"), (None, ENGLISH, "en")]
    docs = [(doc_id, text, lang, "here", 7, 0.25, "mine", -1, None) for doc_id, text, lang in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, score double, lang_pred string, "
                                "n_lines int, predicted int").write.parquet(f"{place}/documents.parquet")
    spark.createDataFrame([(k, 1) for k in range(40)] + [(41, 0), (None, 1), (42, None)], "doc_id long, quality int").write.parquet(f"{place}/labels.parquet")
    return place


@pytest.fixture(scope="module")
def delivered(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def rest(rows):
    """All columns but the text and its length, which one stage changes."""
    return sorted((tuple(v for k, v in r.asDict().items() if k not in ("text", "n_chars")) for r in rows), key=str)


def test_languages_can_be_chosen(spark, delivered, folder):
    kept = corpus_pipeline.keep_languages(spark, delivered, folder)
    expected = [r for r in delivered.collect() if r.doc_id not in (40, 41, 42)]
    assert kept.columns == delivered.columns and sorted(kept.collect(), key=str) == sorted(expected, key=str)
    english = corpus_pipeline.keep_languages(spark, delivered, folder, ["en", "fr"], 0.9).collect()
    assert {r.doc_id for r in english} == {*range(0, 40, 2), 43, None}
    assert corpus_pipeline.keep_languages(spark, delivered, folder, least_score=1.1).count() == 0


def test_repeated_lines_and_near_copies(spark, delivered, folder):
    kept = corpus_pipeline.drop_repeated_lines(spark, delivered, folder)
    assert kept.columns == delivered.columns and rest(kept.collect()) == rest(delivered.collect())
    texts = {r.doc_id: (r.text, r.n_chars) for r in kept.collect()}
    assert texts[5] == (f"{GERMAN} 5", len(GERMAN) + 2) and texts[40] == ("", 0) and texts[0][0].endswith("said by all of them")
    assert "n_chars" not in corpus_pipeline.drop_repeated_lines(spark, delivered.drop("n_chars"), folder).columns

    copied = delivered.selectExpr("* except (text)", "if(doc_id in (3, 5, 9), 'one two three four five six', text) as text")
    single = corpus_pipeline.keep_one_of_near_copies(spark, copied, folder)
    assert single.columns == copied.columns
    ids = [r.doc_id for r in single.collect()]
    assert 3 in ids and not {5, 9} & set(ids) and {40, 41, 42, None} <= set(ids)


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_no_documents(spark, delivered, folder, name, stage):
    nothing = stage(spark, delivered.where("false"), folder)
    assert nothing.count() == 0 and (name == "packing" or nothing.columns == delivered.columns)


def test_all_stages_in_a_row(spark, folder, delivered):
    pieces = corpus_pipeline.run(spark, folder, languages=["de"])
    ids = {r.doc_id for r in pieces.collect()}
    assert ids and ids <= set(range(1, 40, 2))
    good = corpus_pipeline.keep_good_texts(spark, delivered, folder)
    assert good.columns == delivered.columns and {r.doc_id for r in good.collect()} >= set(range(40))
