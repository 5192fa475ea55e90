import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from foldwise.llm import lookup
from foldwise.llm.lookup import split_by_ids, written
from foldwise.llm.mixing import mix_sources
from foldwise.session import work_folder

# Invented texts of different words; one holds a made-up credential, one the only benchmark item.
WORDS = "river stone market winter letter garden music bridge doctor summer window silver forest captain island " \
        "morning teacher village engine harbour kitchen mountain painter station weather".split()
ITEM = "which harbour did the captain leave before the winter storm reached the island"
SCHEMA = "doc_id long, source string, text string, lang string, spans string, taken long, row string, size string, n_chars long"


def text(k):
    return " ".join(WORDS[(k * 7 + i * (1, 2, 3, 4, 6)[k % 5]) % len(WORDS)] + ("" if i % 3 else f" of {k}") for i in range(24)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    texts = {k: text(k) for k in range(1, 9)}
    texts |= {20: texts[1], 21: f"{texts[2]} {ITEM}", 22: texts[3][:60] + ' the password = "made0up1value" and ' + text(31), 23: "",
              24: None}
    rows = [(i, f"s{i % 2}" if i % 3 else None, t, "en", "kept", 7, "kept", "kept", len(t or "")) for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[3], (None, "s1", text(40), None, None, None, None, None, None)], SCHEMA)


@pytest.mark.parametrize("bits", [1 << 26, 1 << 15, 8])
def test_split_misses_no_id(spark, monkeypatch, bits):
    monkeypatch.setattr(lookup, "FILTER_BITS", bits)
    rows = spark.range(5000).select(F.when(F.col("id") > 0, F.col("id")).alias("doc_id"), F.lit("x").alias("place"))
    few = written(rows.where("doc_id % 100 = 3"), work_folder(spark, "few"))
    maybe, others = (part.toPandas() for part in split_by_ids(rows, few))
    assert list(maybe.columns) == rows.columns and len(maybe) + len(others) == 5000
    assert set(range(3, 5000, 100)) <= set(maybe["doc_id"])
    assert len(maybe) < 60 if bits > 1 << 20 else len(maybe) >= 50


def test_stages_keep_clashing_columns_and_decide(spark, docs, tmp_path):
    spark.createDataFrame([(ITEM,)], "text string").withColumn("item_id", F.lit(1)).write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        kept[name] = [r.asDict() for r in out.collect()]
        if name != "source mixing":
            assert out.columns == docs.columns and out.schema["n_chars"].dataType == docs.schema["n_chars"].dataType
            assert all(r["row"] == "kept" and r["spans"] == "kept" for r in kept[name] if r["doc_id"])
    ids = {name: sorted(r["doc_id"] or 0 for r in rows) for name, rows in kept.items()}
    everything = sorted(r.doc_id or 0 for r in docs.collect())
    assert set(everything) - set(ids["quality rules"]) == {23, 24}
    assert ids["n-gram Jaccard join"] == sorted({*everything} - {0, 20})
    assert ids["benchmark decontamination"] == [i for i in everything if i != 21]
    redacted = next(r for r in kept["secret scans"] if r["doc_id"] == 22)
    assert ids["secret scans"] == everything and "made0up1value" not in redacted["text"]
    assert redacted["n_chars"] == len(redacted["text"])
    assert all(r["taken"] > 0 and r["repeats"] <= 2.1 and r["size"] == "kept" for r in kept["source mixing"] if r["doc_id"])


def test_pipeline_of_an_empty_table(spark, docs, tmp_path):
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_rows_of_one_id_share_what_is_left(spark):
    rows = spark.createDataFrame([(1 if k < 6 else None, "a", "one two three four") for k in range(12)],
                                 "doc_id long, source string, text string")
    found = mix_sources(rows, work_folder(spark, "mix"), share=0.6).collect()
    taken = sum(r.taken for r in found)
    assert len(found) == 12 and abs(taken - 0.6 * 48) <= 6 and all(r.taken <= 4 for r in found)
    assert len({(r.doc_id, r.taken) for r in found}) == 2
