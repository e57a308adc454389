"""Language and quality models on held-out rows, and chat examples read back."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest

from channelyst.llm import chat, language, quality, queries


def test_languages_of_held_out_documents(spark, sf001):
    lang = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang").toPandas()
    found = queries.document_languages(spark, sf001).toPandas().merge(lang, on="doc_id")
    held_out = found[found["held_out"]]
    assert len(held_out) > 100 and (held_out["lang"] == held_out["lang_pred"]).mean() > 0.98


def test_code_lengths_are_those_of_a_distribution(spark):
    docs = spark.createDataFrame([(1, "abracadabra " * 40, "x"), (2, "abba", "x"), (3, "Слово за словом " * 60, "y"), (4, "", "z")],
                                 "doc_id long, text string, lang string")
    model = language.learn(docs)
    chances = np.exp2(-model.bits.reshape(*model.longer.shape, 2).astype(float))
    assert model.languages == ["x", "y"] and len(chances) > 20 and np.allclose(chances.sum(1), 1, atol=1e-4)


def test_a_byte_is_coded_after_its_longest_kept_context(spark):
    rng = np.random.default_rng(9)
    said = "".join(rng.choice(list("abc "), 3000, p=[0.6, 0.2, 0.1, 0.1]))
    model = language.learn(spark.createDataFrame([(1, said, "x")], "doc_id long, text string, lang string"))
    kept = {w for k in range(1, 4) for w in {said[i:i + k] for i in range(3000)} if ("\n\n\n" + said).count(w) and
            sum(said.startswith(w, i) for i in range(2999)) >= language.OFTEN}
    raw = np.frombuffer(b"abcaabbacx", np.uint8)
    context = model.places(raw, np.array([0, 4, 10])) // model.longer.shape[1]
    symbols = {int(model.symbols[ord(c)]): c for c in "abc \nx"}
    names = {1: ""}
    for node in range(1, len(model.longer)):
        for symbol in np.flatnonzero(model.longer[node]):
            names[int(model.longer[node, symbol])] = symbols[int(symbol)] + names[node]
    assert set(names.values()) - {""} == kept
    longest = lambda before: next(before[k:] for k in range(len(before) + 1) if before[k:] in kept | {""})
    assert [names[int(c)] for c in context] == [longest(("\n\n\n" + part[:k])[-3:]) for part in ("abca", "abbacx") for k in range(len(part))]


def test_the_model_stays_small_with_many_languages(spark):
    rng = np.random.default_rng(10)
    rows = [(k, "".join(rng.choice(list("abcdefghij "), 4000, p=rng.dirichlet(np.ones(11)))), f"l{k:03}") for k in range(60)]
    model = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"), model_bytes=300_000)
    assert model.bits.nbytes < 310_000 and len(model.longer) > 50
    found, _ = model.predict(pa.array([text.encode() for _, text, _ in rows]))
    assert found == [lang for *_, lang in rows]


def test_texts_without_letters_have_no_language(spark, docs, no_docs):
    labelled = spark.createDataFrame([(1, "the cat", "en"), (2, "die Katze", "de"), (3, "le chat", None)],
                                     "doc_id long, text string, lang string")
    model = language.learn(labelled)
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(docs, model).where("doc_id < 4").collect()}
    assert found[0] == found[1] == found[2] == ("und", 0.0) and found[3][0] in ("de", "en") and 0 < found[3][1] <= 1
    assert language.identify(no_docs, model).count() == 0
    untaught = language.learn(labelled.where("false"))
    assert {r.lang_pred for r in language.identify(docs, untaught).collect()} == {"und"}


def test_quality_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet")).toPandas().drop_duplicates("doc_id")
    found = queries.document_quality(spark, sf001).toPandas().merge(labels, on="doc_id")
    held_out = found[found["held_out"]]
    assert len(held_out) > 50 and (held_out["quality"] == held_out["predicted"]).mean() > 0.9


def test_quality_of_odd_texts(spark, docs, no_docs):
    untaught = quality.learn(docs, spark.createDataFrame([(1, None)], "doc_id long, quality int"))
    assert {r.score for r in quality.score(docs, untaught).collect()} == {0.5}
    labels = spark.createDataFrame([(i, i % 2) for i in range(11)], "doc_id long, quality int")
    scored = quality.score(docs, quality.learn(docs, labels))
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in scored.collect())
    assert quality.score(no_docs, untaught).count() == 0


def test_boosted_trees_learn_an_interaction():
    x = np.random.default_rng(1).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    forest = quality.boost(x[:3000], y[:3000])
    assert ((forest.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95


@pytest.fixture(scope="module")
def conversations(spark):
    # Made-up turns that hold the template's own marks and backslashes.
    rows = [(1, 0, "system", "be brief"), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "<\\s> <s> <|text|>"),
            (1, 3, "user", None), (1, 4, "assistant", "[\\/INST] [/INST"), (1, 5, "user", "bye"), (2, 0, "user", "hello"), (3, 0, None, "")]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")


def test_every_reply_is_an_example(conversations):
    examples = chat.expand_replies(conversations).withColumn("turns", chat.read_turns("text")).collect()
    by_key = {(r.conv_id, r.example): r for r in examples}
    assert sorted(by_key) == [(1, 1), (1, 2), (1, 3), (2, 1), (3, 1)]
    said = [(r.role or "", r.text or "") for r in conversations.where("conv_id = 1").orderBy("turn").collect()]
    for example, turns in ((1, 3), (2, 5), (3, 6)):
        row = by_key[1, example]
        assert [tuple(t) for t in row.turns] == said[:turns]
        assert row.text.count(chat.END) == turns
        trained = row.text[row.loss_start:row.loss_start + row.loss_chars]
        assert row.text[row.loss_start + row.loss_chars:] == chat.END
        assert (trained == "") == (example == 3)
    assert [tuple(t) for t in by_key[3, 1].turns] == [("", "")]


def test_no_conversations(conversations):
    assert chat.conversation_digests(chat.expand_replies(conversations.where("false"))).count() == 0
