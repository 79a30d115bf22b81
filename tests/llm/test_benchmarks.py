from __future__ import annotations

from wattlake.llm.benchmarks import contaminated_documents

from .rows import ODD, documents

# A made-up question, once as it stands and then with other values.
ITEM = "A farmer named John has 5 apples and gives 2 apples to Bob before John walks 3 km to sell all of the 5 apples."
OTHER = "A farmer named Mary has 8 apples and gives 4 apples to Tom before Mary walks 9 miles to sell all of the 8 apples."
MIXED = "A farmer named Mary has 8 apples and gives 8 apples to Mary before Ann walks 8 km to sell all of the 7 apples."


def test_literal_and_changed_items_are_found(spark):
    rows = [(30, f"before it {ITEM} after it"), (31, f"intro. {OTHER} more"), (32, MIXED), (33, ITEM.upper()), (34, ITEM[:50]), (35, "A farmer has apples")]
    items = spark.createDataFrame([(1, ITEM), (2, None), (3, "two words"), (None, ITEM)], "item_id long, text string")
    found = contaminated_documents(documents(spark, ODD + rows), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} >= {(30, 1), (31, 1)}
    assert not {r.doc_id for r in found} & ({32, 34, 35} | {i for i, _ in ODD})


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    assert contaminated_documents(documents(spark, []), items).collect() == []
    assert contaminated_documents(documents(spark, [(1, ITEM)]), items.limit(0)).collect() == []


def test_repeated_templates_are_compared_place_by_place(spark):
    # Made-up items: values in a row, and a question that a document holds twice, the second time with values that contradict.
    row = "Which number comes next in the row 2, 4, 8, 16, 32, 64 and why does it?"
    rows = [(1, f"before it {row} after it"), (2, f"first {ITEM} then {MIXED} end"), (3, f"first {MIXED} then {ITEM} end"), (4, MIXED)]
    rows += [(5, ITEM.replace("gives", "then kindly gives")), (6, ITEM), (6, MIXED), (7, row.replace("4, 8, 16, 32", "2, 2, 2, 2"))]
    items = spark.createDataFrame([(1, ITEM), (2, row)], "item_id long, text string")
    found = contaminated_documents(documents(spark, rows), items, share=0.75).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 2), (2, 1), (3, 1), (5, 1), (6, 1)}
    assert all(r.consistent == 1 for r in found)


def test_short_items_are_found_within_longer_texts(spark):
    # Made-up questions of one to seven words.
    texts = ["What is the capital of France?", "(Who wrote it?)", "\"Is the sea of Galilee salty?\"", "Abracadabra!", "?!", "Who knows John?"]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    rows = [(i, f"Some words before. {t} And some words after it.") for i, t in enumerate(texts)] + [(10, "who wrote this, and who knows Mary?"), (11, "Who"), (12, None), (13, "")]
    found = contaminated_documents(documents(spark, rows), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in (0, 1, 2, 3, 5)]


def test_short_items_leave_ordinary_text_alone(spark):
    # Made-up answers of one or two words, which much text holds within its sentences.
    items = spark.createDataFrame(list(enumerate(["the", "Yes", "Yes. No."])), "item_id long, text string")
    rows = [(1, "Now the cat said yes to the dog, yes indeed."), (2, "the end is the end"), (3, "Was it?\nYes. No.\nMaybe"), (4, "Question 4?\r\nYES\r\n")]
    found = contaminated_documents(documents(spark, rows), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(3, 1), (3, 2), (4, 1)]
