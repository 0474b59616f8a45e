from decimal import ROUND_DOWN, ROUND_HALF_EVEN, Context, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions import money
from tallyhouse.functions.text import WHITE_SPACE, parse_key
from tallyhouse.operators import cleansing
from tests.logs import make_df, collect_records

# The input strings in this file are synthetic, and most are intentionally malformed.
AMOUNT_CASES = {
    None: "0",
    "": "0",
    ".5": "0.5",
    "5.": "5",
    "+5": "5",
    "-.5": "-0.5",
    "1_000": "1000",
    "1_._5_": "1.5",
    f"{WHITE_SPACE}2.5{WHITE_SPACE}": "2.5",
    "9" * 20 + "." + "9" * 18: "9" * 20 + "." + "9" * 18,
    **dict.fromkeys(
        [
            " ",
            ".",
            "-",
            "_1",
            "+_1",
            "._5",
            "1e3",
            "1,000",
            "NaN",
            "1 0",
            "4.2.1",
            "--8",
            "0x1F",
            "12d",
        ]
    ),
    **dict.fromkeys(
        [
            "0" * 21,
            "0." + "0" * 19,
            "1\N{ZERO WIDTH SPACE}",
            "\N{FULLWIDTH DIGIT ONE}",
            "9" * 50_000,
        ]
    ),
}

KEY_CASES = {
    **dict.fromkeys(["7", "007", "+7", "\N{NO-BREAK SPACE}7\t", "0" * 40 + "7"], 7),
    "9223372036854775807": 2**63 - 1,
    **dict.fromkeys(
        [
            None,
            "",
            "-0",
            "7.0",
            "1e2",
            "1 2",
            "9223372036854775808",
            "\N{ARABIC-INDIC DIGIT ONE}",
        ]
    ),
}


def evaluate(spark, texts, column_fn):
    df = make_df(spark, [{"text": text} for text in texts], "text string").repartition(
        1
    )
    return {
        row["text"]: row["value"]
        for row in collect_records(df.withColumn("value", column_fn(F.col("text"))))
    }


def test_parse_amount(spark):
    expected = {text: value and Decimal(value) for text, value in AMOUNT_CASES.items()}
    assert evaluate(spark, AMOUNT_CASES, money.parse_amount) == expected


def test_parse_key(spark):
    assert evaluate(spark, KEY_CASES, parse_key) == KEY_CASES


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.from_regex(
            r"-?[0-9]{1,20}\.[0-9]{4}(5|50{12}1|49{13}|[0-9]{0,14})", fullmatch=True
        ),
        min_size=60,
    )
)
def test_rounding_matches_decimal_module(spark, texts):
    for round_fn, rounding in (
        (money.truncate, ROUND_DOWN),
        (money.round_half_even, ROUND_HALF_EVEN),
    ):
        expected = {
            text: Decimal(text).quantize(
                money.MONEY_QUANTUM, rounding, Context(prec=40)
            )
            for text in texts
        }
        assert (
            evaluate(
                spark, texts, lambda text, fn=round_fn: fn(money.parse_amount(text))
            )
            == expected
        )


def test_rejection_reason_is_first_failed_check(spark):
    cases = [
        (("refund", None, 1, "abc"), "bad_key"),
        (("deposit", 1, -1, "5"), "bad_key"),
        (("refund", 1, 1, "abc"), "bad_amount"),
        (("dispute", 1, 1, " "), "bad_amount"),
        (("withdrawal", 1, 1, "5"), "unknown_type"),
        (("Deposit", 1, 1, "5"), "unknown_type"),
        ((None, 1, 1, "5"), "unknown_type"),
        ((" deposit\t", 0, 0, None), None),
    ]
    rows = [
        {"seq": seq, **dict(zip(("type", "client", "tx", "amount"), case))}
        for seq, (case, _) in enumerate(cases)
    ]
    feed = make_df(spark, rows * 2, "payment_feed")
    actual = collect_records(cleansing.get_rejected_rows(feed)) + collect_records(
        cleansing.transactions(feed)
    )
    assert [
        row.get("reason") for row in sorted(actual, key=lambda row: row["seq"])
    ] == [reason for _, reason in cases]
