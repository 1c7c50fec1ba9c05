"""Recurring lines on small made-up documents."""

from orderflow.llm.line_templates import drop_recurring_lines, drop_shared_lines

NOTE = "this passage stands in more than one of the documents"


def test_lines_recur_across_documents(spark):
    rows = [
        (1, f"first text has words of its own\n{NOTE}\nshort line", 9),
        (2, f"{NOTE}\nsecond text has other words than those\nshort line", 9),
        (3, "job 17 ended after 20 seconds on host a1\nthird text talks about something else entirely", 9),
        (4, "job 18 ended after 35 seconds on host b7\nwhat the fourth text says is new", 9),
        (5, "user alice read the page about licences today\nfifth one", 9),
        (6, "user alice read the page about penguins today\nsixth one", 9),
        (7, f"{NOTE}\n{NOTE}", 9),
        (8, None, 9), (9, "", 9), (10, "a line that one text repeats\na line that one text repeats", 9),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    got = {r.doc_id: (r.text, r.n_dropped) for r in drop_recurring_lines(docs).collect()}
    unchanged = {d: (t, 0) for d, t, _ in rows}
    assert got == unchanged | {
        2: ("second text has other words than those\nshort line", 1),
        4: ("what the fourth text says is new", 1), 6: ("sixth one", 1), 7: ("", 2)}
    kept = drop_shared_lines(spark, docs, "").collect()
    assert {r.doc_id for r in kept} == set(range(1, 11)) - {7}
    assert {r.doc_id: r.n_chars for r in kept}[6] == 9 and kept[0].__fields__ == docs.columns


def test_copies_leave_one_document(spark):
    text = "\n".join(f"line number {w} of a text that was copied" for w in ("one", "two", "three"))
    docs = spark.createDataFrame([(d, text) for d in (5, 3, 9)], "doc_id long, text string")
    assert [tuple(r) for r in drop_shared_lines(spark, docs, "").collect()] == [(3, text)]
    assert drop_recurring_lines(docs.limit(0)).collect() == []


def dropped(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r.n_dropped for r in drop_recurring_lines(docs).collect()}


def test_a_leaf_holds_several_templates(spark):
    lines = [f"please read the {rest}" for name in ("alice", "bob") for rest in (
        f"terms of use before {name} signs", f"news about our garden that {name} wrote")]
    lines = [line + " today" * (12 - len(line.split())) for line in lines]
    assert dropped(spark, lines) == {0: 0, 1: 0, 2: 1, 3: 1}


def test_number_rows_recur_only_if_equal(spark):
    rows = ["1 2 3 4 5 6 7", "1 2 3 4 5 6 8", "9 8 7 6 5 4 3", "Total 10 11 12 13 14 15", "Total 20 21 22 23 24 25",
            "1 2 3 4 5 6 7"]
    assert dropped(spark, rows) == {0: 0, 1: 0, 2: 0, 3: 0, 4: 0, 5: 1}


def test_short_boilerplate_goes_and_chance_stays(spark):
    docs = spark.createDataFrame([(i, "All rights reserved.\nyes") for i in range(20)], "doc_id long, text string")
    left = {r.doc_id: r.text for r in drop_recurring_lines(docs).collect()}
    assert left == {i: "yes" if i else "All rights reserved.\nyes" for i in range(20)}
