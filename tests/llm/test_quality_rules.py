from tests.comparing import assert_rows_equal, assert_same_result
from tests.llm.corpora import (
    make_documents_df,
    plan_of,
    prose,
    run_sql,
    with_conflicting_columns,
    write_corpus,
)
from tickloom.llm.quality_rules import RULES, Rule, apply_rules, filter_by_rules
from tickloom.llm.queries import quality_rule_verdicts
from tickloom.llm.statements import QUALITY_VERDICTS_SQL

WORDS = prose(1).split()
LINES = [" ".join(WORDS[start : start + 10]) for start in range(0, len(WORDS), 10)]
# Each text is built to violate only its corresponding rule.
FAILING_TEXT_BY_RULE = {
    "too_short": " ".join(WORDS[:49]),
    "repeated_phrases": " ".join(WORDS[:40] * 2),
    "word_length": " ".join(word * 4 if len(word) > 4 else word for word in WORDS),
    "symbols": " ".join(WORDS) + " " + "#" * 13,
    "few_stop_words": " ".join(word for word in WORDS if len(word) > 4),
    "repeated_lines": "\n".join(f"{line}\n{'x' * 50}" for line in LINES),
    "bullet_lines": "\n".join(f"• {line}" for line in LINES),
    "ellipsis_lines": "...\n".join(LINES),
}


def test_verdicts_match_reference_sql(spark, corpus_dir):
    result = quality_rule_verdicts(spark, corpus_dir)
    assert_same_result(result, run_sql(corpus_dir, QUALITY_VERDICTS_SQL))
    assert result.where("base_failed AND kept").isEmpty()


def test_each_rule_flags_only_its_own_violation(spark):
    assert list(FAILING_TEXT_BY_RULE) == [rule.name for rule in RULES]
    docs = make_documents_df(
        spark, [*FAILING_TEXT_BY_RULE.values(), " ".join(WORDS[:50])]
    )
    verdicts = apply_rules(docs).orderBy("doc_id").collect()
    assert [row.failed_rules for row in verdicts] == [
        *([name] for name in FAILING_TEXT_BY_RULE),
        [],
    ]
    assert_rows_equal(
        filter_by_rules(docs).select("doc_id"), [(len(FAILING_TEXT_BY_RULE),)]
    )


def test_ellipsis_rule_ignores_trailing_whitespace(spark, tmp_path):
    # Synthetic teaser lines. In the last text, the ellipsis is not at the end of the line.
    endings = ["..." + " " * 6, "…" + " \t\v\f\r" * 200, "..." + " " * 20 + "more"]
    texts = [f"{ending}\n".join(LINES) for ending in endings]
    data_dir = write_corpus(tmp_path, documents=enumerate(texts))
    result = quality_rule_verdicts(spark, data_dir)
    expected = [(0, "ellipsis_lines"), (1, "ellipsis_lines"), (2, "")]
    assert_rows_equal(result.select("doc_id", "failed_rules"), expected)
    assert_same_result(result, run_sql(data_dir, QUALITY_VERDICTS_SQL))


def test_overlapping_repeats_count_each_word_once(spark):
    docs = make_documents_df(
        spark, ["a b c x a b c", "a a a a", "a b c A b c", "a b a b", None]
    )
    rows = apply_rules(docs).orderBy("doc_id").select("n_repeat_words").collect()
    assert [count for (count,) in rows] == [6, 4, 0, 0, 0]


def test_thresholds_are_inclusive_and_rules_are_configurable(spark):
    docs = make_documents_df(spark, ["a #", "# #", "", None])
    rules = [Rule("symbols", "n_symbols", per="n_words", most=0.5)]
    assert_rows_equal(filter_by_rules(docs, rules).select("doc_id"), [(0,), (2,), (3,)])
    assert filter_by_rules(docs, []).count() == 4


def test_verdicts_match_quality_labels(spark, sample_data):
    labels_df = spark.read.parquet(f"{sample_data}/labels.parquet")
    verdicts = (
        quality_rule_verdicts(spark, sample_data).join(labels_df, "doc_id").toPandas()
    )
    assert (verdicts.kept == (verdicts.quality == 1) & ~verdicts.base_failed).all()


def test_rules_preserve_other_columns_and_avoid_shuffles_and_udfs(spark, sample_data):
    docs = with_conflicting_columns(
        spark.read.parquet(f"{sample_data}/documents.parquet")
    )
    row = apply_rules(docs).first()
    assert (row["_fields"], row["a.b"]) == ("own", "own") and row.n_words > 0
    for plan in map(plan_of, [apply_rules(docs), filter_by_rules(docs)]):
        assert not any(
            node in plan for node in ("Exchange", "Python", "Arrow", "Generate")
        )
