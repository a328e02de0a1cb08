"""Tests for line-level cleaning and basic text statistics. All sentences are synthetic."""

from random import Random

from pyspark.sql import functions as F

from mansard.llm.line_rules import LineRules, clean_lines
from mansard.llm.text_statistics import text_statistics
from tests.comparing import get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_documents_df,
    make_edge_case_texts,
)

PROSE = "The harbour froze in January, and the boats stayed in until March."
LINE_RULE_CASES = {
    PROSE: None,
    'She said "it will thaw." Nobody believed': None,
    "港口结冰了。": None,
    "It fell from 5 > 4 degrees in the morning to about 3 > 2 by the end of that long day.": None,
    " \t": None,
    "Home | News | About us | Contact.": "navigation",
    "Shop > Garden > Tools": "navigation",
    "  Read more...": "navigation",
    "Copyright 2020 Nobody Ltd. All Rights Reserved.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    f"{PROSE} {PROSE} {PROSE} Its privacy policy said nothing of ice.": None,
    "a headline without an end": "punctuation",
    "BUY!! THIS!! NOW!!": "punctuation",
    "cheap### pills$$$ here.": "punctuation",
}


def test_rules_flag_matching_lines_but_not_prose(spark):
    lines_df = documents(spark, list(LINE_RULE_CASES))
    assert (
        dict(lines_df.select("text", LineRules().fault(F.col("text"))).collect())
        == LINE_RULE_CASES
    )


def test_removes_lines_then_rejects_documents_over_max_loss(spark):
    page = f"Home | News | About\n{PROSE}\n\n{PROSE}\nThis site uses cookies.\nthe end"
    texts = [page, "Fine.\nHome | News | About", "abcd.\nabcde", "abcd.\nabcdef"]
    actual = collect_by_id(clean_lines(documents(spark, texts)))

    assert actual[0].clean_text == f"{PROSE}\n\n{PROSE}"
    assert actual[0][-4:-1] == (1, 1, 1)
    assert [actual[n].lost_share for n in (1, 2)] == [0.75, 0.5]
    assert [actual[n].kept for n in range(4)] == [True, False, True, False]
    assert (
        not clean_lines(documents(spark, [page]), LineRules(max_loss=0.1)).first().kept
    )


def test_returns_all_edge_case_rows_and_rejects_blank_documents(spark):
    docs = make_documents_df(
        spark, [(None, text) for text in make_edge_case_texts()] * 2
    )
    rows = clean_lines(docs.withColumn("clean_text", F.lit(1))).collect()

    assert len(rows) == 2 * len(make_edge_case_texts()) and {
        row.block for row in rows
    } == {"extra"}
    blank_rows = [row for row in rows if not (row.text or "").split()]
    assert {(row.lost_share, row.kept) for row in blank_rows} == {(0, False)}
    assert clean_lines(documents(spark, [])).isEmpty()


def test_text_statistics_match_brute_force(spark):
    rng = Random(12)
    fragments = ["a ", "b ", "a\n", "\n", "é😀 ", "#<\r", " "]
    weights = [30, 5, 3, 1, 1, 1, 1]
    texts = [
        "".join(rng.choices(fragments, weights, k=n)) for n in range(150)
    ] + make_edge_case_texts()
    actual = dict(
        documents(spark, texts)
        .select("doc_id", text_statistics(F.col("text")))
        .collect()
    )
    assert actual == dict(enumerate(map(brute_force.text_statistics, texts)))


def test_plan_has_no_shuffle_or_udf_and_evaluates_rules_once(spark, data_dir):
    plan = get_physical_plan(
        clean_lines(spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet"))
    )
    assert not [node for node in ("Exchange", "Python", "Arrow") if node in plan]
    assert plan.count("lorem ipsum") == 1
