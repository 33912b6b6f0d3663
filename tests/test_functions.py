from pyspark.sql import functions as F

from keyloom.functions import parse, text
from keyloom.operators import counting
from tests.conftest import line_table


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first()["r"]


def test_whitespace_tokens_keep_case_punctuation_and_no_break_space(spark):
    assert _one(spark, text.whitespace_tokens, "a  b \t\fA x word, word.\r") == ["a", "b", "A x", "word,", "word."]
    assert _one(spark, text.whitespace_tokens, " \t ") == []


def test_split_pieces_drop_trailing_keep_leading(spark):
    assert _one(spark, lambda c: text.split_pieces(c, " "), "a  b ") == ["a", "", "b"]
    assert _one(spark, lambda c: text.split_pieces(c, " "), " A\ta") == ["", "A\ta"]
    assert _one(spark, lambda c: text.split_pieces(c, " "), "") == [""]
    assert _one(spark, lambda c: text.split_pieces(c, " "), "  ") == []


def test_strip_cr_only_one_trailing(spark):
    assert _one(spark, text.strip_cr, "a\r") == "a"
    assert _one(spark, text.strip_cr, "a\r\r") == "a\r"
    assert _one(spark, text.strip_cr, "a\rb") == "a\rb"


def test_decimal_and_int_parsing(spark):
    for good, want in [("23.5", 23.5), (" -6.64 ", -6.64), ("5", 5.0), ("1e3", 1000.0)]:
        assert _one(spark, parse.to_double, good) == want
    for bad in ["n/a", "", "NaN", "x", "-", "12..5", "1,5"]:
        assert _one(spark, parse.to_double, bad) is None
    assert [_one(spark, parse.to_int32, t) for t in ["+7", "007", "-0", "2147483647"]] == [7, 7, 0, 2147483647]
    assert [_one(spark, parse.to_int32, t) for t in ["12a", "3.5", "2147483648", "0x1F", "1,000", "--4"]] == [None] * 6


def test_full_match_anchors_whole_line(spark):
    df = line_table(spark, ["1,101,2", "101", "x101 y", "1101"])
    kept = df.where(text.full_match(F.col("line"), ".*101.*")).select("line").collect()
    assert [r[0] for r in kept] == ["1,101,2", "101", "1101"]
    assert [r[0] for r in df.where(text.full_match(F.col("line"), "101")).collect()] == [2]


def test_word_counts_on_small_text(spark):
    df = line_table(spark, ["a  b ", " A\ta", "", "  "])
    ws = {r.token: r["count"] for r in counting.token_count(counting.whitespace_token_rows(df)).collect()}
    assert ws == {"a": 2, "b": 1, "A": 1}
    sp = {r.token: r["count"] for r in counting.token_count(counting.piece_rows(df, " ")).collect()}
    assert sp == {"": 3, "a": 1, "b": 1, "A\ta": 1}
