"""All stages from documents to packed sequences, on rows made up for the test."""

import zlib

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tillpoint.llm import jobs, language, secrets


def test_a_small_corpus_becomes_sequences(spark, scratch, data_root):
    prose = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").where("lang = 'en' AND n_chars BETWEEN 800 AND 5000 AND text NOT LIKE '%=%'")
    good = [r.text for r in prose.orderBy("doc_id").limit(60).collect()]
    pick = np.random.default_rng(1)
    letters = ["".join(pick.choice(list("bcdfghjklmnpqrstvwxyz"), 6)) for _ in range(300)]
    added = {
        900: good[0],
        901: " ".join(letters),
        902: "A few words.",
        903: None,
        904: good[1] + " client_id=shop1 " + "q8Zt4LpX2mWc9RvK7sYd",  # made up for the test
    }
    rows = [(i, t, None if i == 901 else "en", "own", 1.5, "x") for i, t in [*enumerate(good), *added.items()]]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, score double, lang_pred string")
    table.withColumn("n_chars", table.doc_id).write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")

    kept = language.in_known_language(docs)
    assert kept.columns == docs.columns and {(r.score, r.lang_pred) for r in kept.collect()} == {(1.5, "x")}
    assert {r.doc_id for r in docs.collect()} - {r.doc_id for r in kept.collect()} == {901, 903}

    packed = corpus_pipeline.run(spark, scratch).collect()
    ids = {}
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        assert len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32
        ids[r.doc_id] = ids.get(r.doc_id, b"") + bytes(r.ids)
    assert not {900, 901, 902, 903} & set(ids) and len(ids) >= 0.8 * len({t for t in good})
    library = Tokenizer.from_file(jobs.tokenizer_file())
    text = {d: library.decode(np.frombuffer(i, "<u4")[:-1].tolist(), skip_special_tokens=False) for d, i in ids.items()}
    assert all(text[d] == secrets.redact(good[d]) for d in text if d < 900)
    assert 904 not in text or "q8Zt4LpX" not in text[904]
