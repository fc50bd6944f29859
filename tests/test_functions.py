"""Tests for column expressions. All names and keys are synthetic."""

import hashlib
import hmac
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from tableshift.functions import codes, crypto, formats, names, text, times
from tableshift.sources.scan import create_literal_df
from tests.support import get_query_plan

SECRET_KEY = crypto.Secret(b"0123456789abcdef")


@pytest.fixture
def apply(spark):
    """Provide a helper that evaluates a column expression over a list of values."""

    def evaluate(expression, values, data_type="string"):
        df = create_literal_df(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        return [row[0] for row in df.select(expression(col("value"))).collect()]

    return evaluate


def test_normalize_text_preserves_accents_tabs_and_inner_spaces(apply):
    assert apply(text.normalize_text, ["  é  a\t ", "straße", None]) == [
        "É  A\t",
        "STRASSE",
        None,
    ]


def test_fold_accents_handles_composed_and_decomposed_letters(apply):
    assert apply(text.fold_accents, ["Hélène Lœwy", "Hé", "Ça"]) == [
        "Helene Loewy",
        "He",
        "Ca",
    ]


def test_stored_length_counts_code_points_without_trailing_spaces(apply):
    assert apply(text.stored_length, [" 𠀀é  ", "a\t", ""]) == [3, 2, 0]


def test_significant_digits_returns_null_for_placeholders(apply):
    assert apply(text.significant_digits, ["01.02", "00 00", "n/a"]) == [
        "0102",
        None,
        None,
    ]


def test_sorted_words_ignores_titles_initials_order_and_duplicates(apply):
    words = apply(
        lambda name: text.sorted_words(name, ["DR"]), ["Dr. J. Roux-Éva roux", "%"]
    )
    assert words == [["ROUX", "ÉVA"], []]


def test_trigrams_are_distinct_and_split_on_code_points(apply):
    assert apply(text.trigrams, ["ABABA", "𠀀A 𠀁"]) == [
        ["ABA", "BAB"],
        ["𠀀A ", "A 𠀁"],
    ]


def test_code_matching_is_exact_and_case_sensitive(apply):
    values = ["M", "m", "", None]
    assert apply(lambda code: codes.remap_codes(code, {"M": "1"}, "U"), values) == list(
        "1UUU"
    )
    assert apply(lambda code: codes.restrict_codes(code, ["M"]), values) == [
        "M",
        None,
        None,
        None,
    ]


def test_classify_by_keywords_uses_first_fully_matching_rule(apply):
    rules = [(["A", "B"], "both"), (["B"], "one")]
    labels = apply(
        lambda name: codes.classify_by_keywords(name, rules, name), ["BA", "B", "A"]
    )
    assert labels == ["both", "one", "A"]


def test_periods_are_start_inclusive_and_end_exclusive(apply):
    periods = times.yearly_periods(2021, 2022, "later")
    timestamps = [
        datetime(2020, 12, 31, 23, 59, 59, 999999),
        *(period.start for period in periods),
    ]
    labels = apply(lambda ts: times.period_of(ts, periods), timestamps, "timestamp_ntz")
    assert labels == [None, "2021", "2022", "later"]
    in_range = apply(
        lambda ts: times.within(ts, periods[::2]), timestamps, "timestamp_ntz"
    )
    assert in_range == [False, True, False, True]
    assert times.covers_range(periods, timestamps[1], datetime(2099, 1, 1))
    assert not times.covers_range(periods, timestamps[0], timestamps[2])
    assert not times.covers_range(periods[::2], timestamps[1], timestamps[3])


def test_hour_start_ignores_session_time_zone_dst_gap(apply):
    hours = apply(times.hour_start, [datetime(2026, 3, 8, 2, 59)], "timestamp_ntz")
    assert hours == [datetime(2026, 3, 8, 2)]


def test_zero_pad_does_not_truncate(apply):
    assert apply(lambda n: formats.zero_pad(n, 3), [7, 12345], "bigint") == [
        "007",
        "12345",
    ]


def test_pretty_size_formats_as_integer_with_unit(apply):
    sizes = apply(formats.pretty_size, [0, 10239, 10240, 15 * 2**20, 2**50], "bigint")
    assert sizes == ["0 bytes", "10239 bytes", "10 kB", "15 MB", "1024 TB"]


def test_split_name_parts_preserves_particles_and_hyphens(apply):
    raw_names = ["Dr Anne-Luce  de La Roche\t", "D'ARC, J.", "Dr Drouet"]
    parts = apply(lambda name: names.split_name_parts(name, ["DR"]), raw_names)
    assert parts == [["Anne-Luce", "de La Roche"], ["D'ARC"], ["Drouet"]]
    assert apply(names.initial_of, raw_names) == [None, "J", None]


def test_capitalised_leaves_mixed_case_names_unchanged(apply):
    assert apply(names.capitalised, ["ROUX-LÉVY", "de Roux"]) == [
        "Roux-Lévy",
        "de Roux",
    ]


def test_encryption_is_nondeterministic_and_round_trips(apply):
    ciphertexts = apply(
        lambda plaintext: crypto.encrypt(plaintext, SECRET_KEY),
        ["é 1", "é 1", "", None],
    )
    assert ciphertexts[0] != ciphertexts[1]
    assert [ciphertext and len(ciphertext) for ciphertext in ciphertexts] == [
        32,
        32,
        28,
        None,
    ]
    decrypted = apply(
        lambda ciphertext: crypto.decrypt(ciphertext, SECRET_KEY).cast("string"),
        ciphertexts,
        "binary",
    )
    assert decrypted == ["é 1", "é 1", "", None]


def test_decrypt_returns_null_for_corrupt_ciphertext_or_wrong_key(apply):
    (wrong_key_ciphertext,) = apply(
        lambda plaintext: crypto.encrypt(plaintext, crypto.Secret(b"x" * 16)), ["1"]
    )
    invalid_ciphertexts = [wrong_key_ciphertext, wrong_key_ciphertext[:20], b"", b"1"]
    assert (
        apply(
            lambda ciphertext: crypto.decrypt(ciphertext, SECRET_KEY),
            invalid_ciphertexts,
            "binary",
        )
        == [None] * 4
    )


def test_rejects_invalid_key_length(spark):
    with pytest.raises(ValueError, match="not 17"):
        crypto.decrypt(col("value"), crypto.Secret(SECRET_KEY.value + b"\n"))


@pytest.mark.parametrize("key", [SECRET_KEY.value, b"k" * 64, b"k" * 65])
def test_search_token_matches_standard_hmac(apply, key):
    values = ["é 1 ", ""]
    tokens = apply(
        lambda plaintext: crypto.search_token(plaintext, crypto.Secret(key)), values
    )
    assert tokens == [
        hmac.new(key, value.encode(), hashlib.sha256).hexdigest() for value in values
    ]


def test_key_does_not_leak_into_query_plan_or_repr(spark):
    df = spark.range(3).select(crypto.encrypt(col("id").cast("string"), SECRET_KEY))
    df.collect()
    debug_output = (
        get_query_plan(df, "extended")
        + get_query_plan(df, "codegen")
        + repr(df)
        + repr(SECRET_KEY)
    ).lower()
    assert (
        SECRET_KEY.value.decode() not in debug_output
        and SECRET_KEY.value.hex() not in debug_output
    )
