"""Language models, toxicity, fingerprints and record files."""

import random
import struct

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm import toxicity
from ledgerloom.llm.fingerprint import compare_fingerprints, fingerprint, likeness
from ledgerloom.llm.language_id import identify_languages, learn_languages
from ledgerloom.llm.token_records import framed, read_index, read_token_records, unframed, write_token_records
from ledgerloom.llm.tokens import read_tokenizer
from ledgerloom.llm.toxicity import learn_toxicity, score_toxicity, without_toxic

SYLLABLES = {"xx": ["ka", "mo", "ti", "ru"], "yy": ["sch", "ein", "ung", "ber"], "zz": ["éau", "que", "oi", "le"]}


def _prose(lang, n):
    return " ".join("".join(random.choices(SYLLABLES[lang], k=random.randrange(1, 4))) for _ in range(n)) + "."


def test_languages_of_held_out_texts(spark):
    random.seed(1)
    rows = [(k, lang, _prose(lang, 30)) for k, lang in enumerate(random.choices(list(SYLLABLES), k=600))]
    odd = [(None, None, "kamo tiru"), (-1, "xx", None), (-2, "xx", "12 - 34"), (-3, None, "²")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, lang string, text string")
    found = {row.doc_id: row for row in identify_languages(docs, learn_languages(docs, F.col("doc_id") % 2 == 0)).collect()}
    assert sum(found[k].lang_pred == lang for k, lang, _ in rows if k % 2) >= 295
    assert found[None].lang_pred == "xx" and all(found[k].lang_pred == "und" and found[k].score == 0 for k in (-1, -2, -3))
    unlearnt = identify_languages(docs, learn_languages(docs.limit(0), F.lit(True)))
    assert unlearnt.where("lang_pred = 'und'").count() == len(rows) + 4


def test_toxicity_of_held_out_texts(spark):
    random.seed(2)
    insults = ["blockhead", "nitwit", "scoundrel"]  # mild ones, made up to be typical of the texts labelled 1
    rows = [(k, _prose("xx", 20) + (f" {random.choice(insults)} " if k % 4 == 0 else " ") + _prose("xx", 20)) for k in range(600)]
    rows += [(1000, "kamo bl.ock-head"), (1001, "ti scounndrel"), (1002, ""), (1003, None), (None, "ka nitwit")]
    docs = spark.createDataFrame([(k, text, 0.5) for k, text in rows], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(600)] + [(7, None)], "doc_id long, toxic int")
    model = learn_toxicity(docs, labels, F.col("doc_id") < 400)
    found = {row.doc_id: row.score for row in score_toxicity(docs, model).collect()}
    assert all((found[k] >= 0.3) == (k % 4 == 0) for k in range(600))
    assert min(found[k] for k in (None, 1000, 1001)) >= 0.3 and found[1002] == found[1003] == 0
    kept = without_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == 452
    assert score_toxicity(docs, learn_toxicity(docs, labels.limit(0), F.lit(True))).where("score = 0").count() == len(rows)


def test_words_of_few_harmless_texts_are_no_insults(spark):
    random.seed(4)
    rare = ["".join(random.choices("bdfglnprsv", k=7)) for _ in range(300)]
    rows = [(k, _prose("xx", 20) + " " + " ".join(random.sample(rare, 6)) + (" nitwit" if k % 10 == 0 else "")) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 10 == 0)) for k in range(3000)], "doc_id long, toxic int")
    model = learn_toxicity(docs, labels, F.col("doc_id") < 2000, per_label=40)  # few of the rare words are in the sample
    assert model.landmarks.words[0] == "nitwit"
    found = {row.doc_id: row.score for row in score_toxicity(docs, model).collect()}
    assert all((found[k] >= 0.3) == (k % 10 == 0) for k in range(2000, 3000))


def test_written_forms_of_a_word_are_judged_once():
    model = toxicity.ToxicityModel(["ka nitwit", "ka mo"] * 5, [1, 0] * 5, {"nitwit": 5}, ["ka", "mo"], {})
    judged, values = [], model.word_values
    model.word_values = lambda words: judged.extend(words) or values(words)
    texts = [pa.RecordBatch.from_pydict({"text": [text]}) for text in ("ti Ti, TI!", "(ti)", "nit-wit ti")]
    scores = [score for _, found in toxicity._scores(model, texts) for score in found]
    assert sorted(judged) == ["nitwit", "ti"]
    assert scores[0] == scores[1] < 0.3 <= scores[2]


def test_spaced_short_and_many_worded_insults(spark):
    random.seed(5)
    insults = ["blockhead", "git", "sour old pickle"]  # mild ones, made up to be typical of the texts labelled 1
    harmless = ["sour", "old", "pickle", "old sour", "pickle old"]
    rows = [(k, f"{_prose('xx', 20)} {random.choice(harmless if k % 4 else insults)} {_prose('xx', 20)}") for k in range(1200)]
    rows += [(2000, "kamo b l o c k h e a d ti"), (2002, "ka Sour, old pickle!"), (2003, "ka m o t i ru")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(1200)], "doc_id long, toxic int")
    found = {row.doc_id: row.score for row in score_toxicity(docs, learn_toxicity(docs, labels, F.col("doc_id") < 800)).collect()}
    assert all((found[k] >= 0.3) == (k % 4 == 0) for k in range(800, 1200))
    assert found[2000] >= 0.3 and found[2002] >= 0.3 and found[2003] < 0.3


def test_no_phrase_is_left_out_however_many_there_are(spark):
    random.seed(6)
    parts = ["".join(random.choices("bdfglnprsv", k=6)) for _ in range(201)]  # made-up words, harmless one by one
    phrases = [" ".join(pair) for pair in zip(parts[:200:2], parts[1:200:2])]
    rows = [(f"{_prose('xx', 1)[:-1]}{'abcdefghijkl'[k]} {phrase}", 1) for phrase in phrases for k in range(12)]
    rows += [(part, 0) for part in parts] + [(f"{phrases[7]} again", 0)]
    texts = spark.createDataFrame(rows, "text string, toxic int")
    found = toxicity._phrases(toxicity._evidence(texts, 0.1), texts, set(), 0.1)
    assert phrases[7] not in found and len(found) > 90
    alike = toxicity.Landmarks([phrase.replace(" ", "") for phrase in found]).likeness([phrase.replace(" ", "") for phrase in phrases])
    assert [bool(one) for one in alike.max(1) >= toxicity.SAME] == [k != 7 for k in range(100)]


def test_fingerprints_tell_edited_from_other_texts(spark):
    random.seed(3)
    texts = [_prose(random.choice(list(SYLLABLES)), 200) for _ in range(60)]
    near = [likeness(fingerprint(text), fingerprint(text[:len(text) * 3 // 4] + other[:len(text) // 4])) for text, other in zip(texts, texts[1:])]
    far = [likeness(fingerprint(text), fingerprint(other)) for text, other in zip(texts, texts[1:])]
    assert sum(a > b for a, b in zip(near, far)) >= 55 and all(0 <= x <= 1 for x in near + far)
    row = compare_fingerprints(spark.createDataFrame([(1, None, "")], "doc_id long, a string, b string"), "a", ["b"]).first()
    assert row.a_print == row.b_print and row.b_likeness == 1


def test_records_come_back_in_order(spark, scratch):
    texts = ["Some words, twice", "Some words, twice", "", None, "ÄÖ é", "İstanbul xİy", "long " * 20_000] + [_prose("yy", 9) for _ in range(50)]
    docs = spark.createDataFrame([(k * 3, text, 1) for k, text in enumerate(texts)], "doc_id long, text string, width int").repartition(5)
    write_token_records(docs, f"{scratch}/a", read_tokenizer("word_bpe_49k.json"), end_id=1)
    found = read_token_records(read_index(spark, f"{scratch}/a"), f"{scratch}/a").orderBy("doc_id").collect()
    library, start = Tokenizer.from_str(read_tokenizer("word_bpe_49k.json")), 0
    for row, text in zip(found, texts, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.start, row.n_tokens, bytes(row.ids)) == (start, len(ids), struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)
    record = bytearray(framed(b"data"))
    assert unframed(bytes(record)) == b"data"
    record[13] ^= 1  # damaged on purpose
    with pytest.raises(ValueError):
        unframed(bytes(record))
