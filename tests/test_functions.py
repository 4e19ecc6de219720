"""Edge-case tests for column expressions."""

from pyspark.sql import functions as F

from contentrec.functions import fields, text, urls


def evaluate_expression(spark, expression, *inputs):
    """Evaluate the expression for each input, given as a string or a tuple of strings."""
    records = [
        (i, *(args if isinstance(args, tuple) else (args,)))
        for i, args in enumerate(inputs)
    ]
    input_columns = [f"given_{i}" for i in range(len(records[0]) - 1)]
    df = spark.createDataFrame(
        records,
        ", ".join(["number int", *(f"{name} string" for name in input_columns)]),
    )
    return [
        value
        for _, value in sorted(
            df.select("number", expression(*map(F.col, input_columns))).collect()
        )
    ]


def assert_expression_results(spark, expression, cases: dict):
    assert dict(zip(cases, evaluate_expression(spark, expression, *cases))) == cases


def answer(**scores) -> str:
    return ";".join(f"__label__{label}:{score}" for label, score in scores.items())


def test_tokenizes_scripts_with_and_without_spaces(spark):
    cases = {
        "Don't STOP_me, École 42": ["don", "t", "stop", "me", "école", "42"],
        "中文字 中 a中b": ["中文", "文字", "中", "a", "中", "b"],
        "नमस्ते। दुनिया": ["नमस्ते", "दुनिया"],
        " ... ": [],
    }
    assert_expression_results(spark, text.tokens, cases)


def test_sentence_count_ignores_segments_without_tokens(spark):
    assert_expression_results(
        spark,
        text.sentence_count,
        {"a. b! c? d\ne": 5, "a... - . b": 2, "中。文！字？क। ख": 5, "?!": 0},
    )


def test_count_terms_does_not_truncate_long_text(spark):
    (counts,) = evaluate_expression(
        spark,
        lambda column: text.count_terms(text.tokens(column)),
        "b a " * 100_000 + "last",
    )
    assert [tuple(count) for count in counts] == [
        ("a", 100_000),
        ("b", 100_000),
        ("last", 1),
    ]


def test_strip_html_removes_only_tags(spark):
    unclosed_tags = "<" * 200_000
    cases = {
        "<p>a &amp; b</p><script>x()</script>": "a &amp; bx()",
        "1<2 and 3>2": "12",
        "a<>b<i>c": "a<>bc",
        "<a\nb>$1 < 2": "$1 < 2",
        unclosed_tags: unclosed_tags,
        None: None,
    }
    assert_expression_results(spark, text.strip_html, cases)


def test_numeric_parsing_accepts_only_plain_literals(spark):
    invalid_cases = dict.fromkeys(
        ["", " 1", "1\n", "NaN", "inf", "1e999", "1d", "0x10", "."]
    )
    assert_expression_results(
        spark,
        fields.to_decimal,
        {"-1.5e2": -150.0, "+.5": 0.5, "7.": 7.0} | invalid_cases,
    )
    assert_expression_results(
        spark,
        fields.to_integer,
        {"+7": 7, "-0": 0, "1.0": None, "9" * 30: None} | invalid_cases,
    )


def test_extracts_host_from_url(spark):
    assert_expression_results(
        spark,
        urls.host,
        {
            "http://A.example:80/x": "a.example",
            "a://b?c": "b",
            "a.example/x": None,
            "://": "",
        },
    )
    assert_expression_results(
        spark,
        urls.host_as_written,
        {"http://A.example:80/x": "A.example:80", "no-slash": ""},
    )
