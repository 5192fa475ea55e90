from foldwise.llm.decontamination import find_leaks
from foldwise.llm.warc import read_archives, write_archives
from foldwise.session import work_folder

BIG = 2 ** 60 + 3
ITEM = "the quick brown fox jumps over the lazy dog while nobody looks"


def test_archives_keep_large_and_missing_ids(spark):
    page = "<p>" + "long enough " * 100
    pages = spark.createDataFrame([(BIG, None, page), (BIG - 1, None, page), (None, None, page), (7, None, None)],
                                  "page_id long, url string, html string")
    found = sorted((r.record_id, r.type, r.refers_to or "") for r in read_archives(
        spark, write_archives(pages, work_folder(spark, "archives"))).collect())
    assert found == [("urn:page:", "response", ""), (f"urn:page:{BIG - 1}", "revisit", f"urn:page:{BIG}"),
                     (f"urn:page:{BIG}", "response", ""), ("urn:page:7", "response", "")]
    assert read_archives(spark, write_archives(pages.limit(0), work_folder(spark, "archives"))).count() == 0


def test_leaks_keep_ids_and_tell_exact_places(spark):
    # Edited on purpose: two letters more, two less, and one changed.
    longer, shorter = ITEM.replace("lazy", "laxxzy"), ITEM.replace("lazy", "ly")
    texts = ["say: " + ITEM + " again", "say: " + longer + " again", "say: " + shorter + " again", "say: " + ITEM.replace("fox", "fix")]
    docs = spark.createDataFrame([(BIG, texts[0]), (None, texts[1]), (BIG + 1, texts[2]), (4, texts[3]), (5, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, ITEM), (2, None), (3, "")], "item_id long, text string")
    found = {r.doc_id: (r.start, r.end, r.distance) for r in find_leaks(docs, items).collect()}
    assert found == {BIG: (5, 5 + len(ITEM), 0), None: (5, 7 + len(ITEM), 2), BIG + 1: (5, 3 + len(ITEM), 2), 4: (5, 5 + len(ITEM), 1)}
    assert find_leaks(docs, items.where("item_id > 1")).count() == find_leaks(docs.limit(0), items).count() == 0
    assert find_leaks(docs, items.limit(0)).columns == find_leaks(docs, items).columns
