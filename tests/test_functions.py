"""Tests for column expressions on synthetic edge-case values."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from dispense_recon.functions.cribs import crib_bounds, crib_number
from dispense_recon.functions.mail import (
    fill_template,
    find_missing_placeholders,
    report_name,
    format_subject,
)
from dispense_recon.functions.messages import (
    begins_with_words,
    last_word,
    message_pattern,
    word_at,
)
from dispense_recon.functions.statistics import wilson_lower_bound
from dispense_recon.functions.text import (
    escape_html,
    fold_key,
    or_na,
    squash_key,
    strip_spaces,
)
from dispense_recon.functions.times import seconds_between, start_of_hour

CASES = {
    "crib_number": (
        crib_number,
        {"17-A03": 17, "007": 7, "9" * 18: 10**18 - 1, "9" * 19: None}
        | dict.fromkeys(["-1", "+1-A", " 1-A", "1\n", "١-A", "", None]),
    ),
    "crib_bounds": (
        crib_bounds,
        {"5": (5, 5), "5-5": (5, 5), " 30 - 034 ": (30, 34), "0-1": (0, 1)}
        | dict.fromkeys(
            ["4-3", "1-2-3", "7-", "-7", "1–2", "1,2", "1\n", "\t1", "", None]
        ),
    ),
    "begins_with_words": (
        lambda text: begins_with_words(text, "a b"),
        {
            "a b": True,
            "a b c": True,
            "a b:": False,
            " a b": False,
            "A b": False,
            "a  b": False,
        },
    ),
    "word_at": (
        lambda text: word_at(text, 2),
        {"a b c d e": "c", "a b  c": "", "a b": None},
    ),
    "last_word": (last_word, {"a b": "b", "a b ": "", "a\tb": "a\tb"}),
    "message_pattern": (
        message_pattern,
        {"E1  at 1-A (x)\r\n2": "#  at # (x)", "a\t1 ١": "# ١", None: "", "\n": ""}
        | {"x" * 200_000: "x" * 200_000},
    ),
    "strip_spaces": (
        strip_spaces,
        {" G L 1 ": "GL1", "a\xa0b\t": "a\xa0b\t", None: None},
    ),
    "or_na": (
        or_na,
        {None: "NA", "None": "NA", "none": "none", "": "", "None ": "None "},
    ),
    "fold_key": (fold_key, {" e 1  ": " E 1", "éß\t": "éß\t", None: None}),
    "squash_key": (squash_key, {" e 1 ": "E1"}),
    "escape_html": (escape_html, {'<a> &amp; "b"': '&lt;a&gt; &amp;amp; "b"'}),
}


def evaluate(spark, *columns):
    return list(spark.range(1).select(*columns).first())


@pytest.mark.parametrize("name", CASES)
def test_string_function_returns_expected_values(spark, name):
    function, expected = CASES[name]
    results = evaluate(
        spark, *(function(F.lit(text).cast("string")) for text in expected)
    )
    assert dict(zip(expected, results, strict=True)) == expected


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    in_gap = "TIMESTAMP_NTZ'2024-03-10 02:30:00.25'"
    before_gap = "TIMESTAMP_NTZ'2024-03-10 01:30'"
    hour = start_of_hour(in_gap).cast("string")
    elapsed = seconds_between(before_gap, in_gap)
    assert evaluate(spark, hour, elapsed) == ["2024-03-10 02:00:00", 3600.25]


def test_wilson_bound_matches_published_values(spark):
    counts = [(0, 20), (81, 263), (1, 29)]
    bounds = (
        wilson_lower_bound(F.lit(successes), F.lit(trials))
        for successes, trials in counts
    )
    assert evaluate(spark, *bounds) == pytest.approx([0, 0.2553, 0.0061], abs=1e-4)


def test_fill_template_replaces_first_occurrence_with_literal_value(spark):
    template = "100% <b>?</b> <a>\n</a> $1 <a>again</a>"
    rendered = fill_template(template, {"a": F.lit(7), "b": F.lit("<a>%s\\1</a>")})
    assert evaluate(spark, rendered) == ["100% <a>%s\\1</a> 7 $1 <a>again</a>"]


def test_unclosed_placeholder_is_reported_as_missing():
    assert find_missing_placeholders("<a></a><b>", ["a", "b", "c"]) == ["b", "c"]
    with pytest.raises(ValueError, match="lacks the slots b"):
        fill_template("<b>", {"b": None})


def test_formats_subject_and_report_name(spark):
    day = F.lit(date(2024, 3, 1))
    assert evaluate(spark, format_subject(F.lit(None), day), report_name(day)) == [
        "RELATORIO ESPECIAL DE FLUXO -  - 2024-03-01",
        "RelatorioEspFluxo2024-03-01",
    ]
