"""Column helpers on small hand-made rows, including odd ones."""

from pyspark.sql import functions as F

from tablelearn.functions import hashing, images, text


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_tokens_split_at_non_ascii_word_characters(spark):
    rows = [("Don't STOP, a_b $20.5",), ("Café über",), ("",), ("?!",), (None,), ("CAFÉ ÜBERALL",)]
    got = one(spark, text.word_tokens("s"), rows, "s string")
    assert got == [["don", "t", "stop", "a_b", "20", "5"], ["caf", "ber"], [], [], [], ["caf", "berall"]]


def test_case_does_not_change_tokens(spark):
    got = one(spark, text.word_tokens("s"), [("Theft OF Bicycle",), ("theft of bicycle",)], "s string")
    assert got[0] == got[1]


def test_stop_words_replace_the_default_list_and_keep_order_and_repeats(spark):
    got = one(spark, text.filtered_tokens("s"), [("The a of T a the http https amp rt c on",)], "s string")
    assert got == [["a", "of", "a", "on"]]


def test_stop_word_removal_ignores_case(spark):
    df = spark.createDataFrame([(["The", "a", "of", "t", "a", None],)], "t array<string>")
    got = df.select(text.drop_stop_words("t", ["the", "t"])).first()[0]
    assert got == ["a", "of", "a", None]


def test_label_text_trims_white_space_and_upper_cases(spark):
    rows = [(" theft ",), ("\tTheft\n",), ("",), ("   ",), (None,)]
    assert one(spark, text.label_text("s"), rows, "s string") == ["THEFT", "THEFT", None, None, None]


def test_blank_covers_null_empty_and_white_space(spark):
    rows = [(None,), ("",), (" \t\n",), (" x ",)]
    assert one(spark, text.is_blank("s"), rows, "s string") == [True, True, True, False]


def test_unit_draw_matches_md5_of_seed_and_key(spark):
    import hashlib

    keys = [0, 1, 42, 10000000008, -5]
    got = one(spark, hashing.unit_draw(F.col("k"), 100), [(k,) for k in keys], "k long")
    for k, u in zip(keys, got):
        want = int(hashlib.md5(f"100:{k}".encode()).hexdigest()[:8], 16) / 2**32
        assert u == want
        assert 0 <= u < 1


def test_part_of_uses_cumulative_normalised_weights(spark):
    rows = [(0.0,), (0.69,), (0.7,), (0.99,)]
    got = one(spark, hashing.part_of(F.col("u"), [7, 3], ["train", "test"]), rows, "u double")
    assert got == ["train", "train", "test", "test"]


def test_scaled_pixels_in_float(spark):
    df = spark.createDataFrame([([[0, 51, 127], [128, 255, 1]],)], "image array<array<int>>")
    got = df.select(images.scaled_pixels(F.col("image"))).first()[0]
    import numpy as np

    want = ((np.array([0, 51, 127, 128, 255, 1], dtype=np.float32) - 127.5) / 127.5).astype(np.float32)
    assert np.array_equal(np.array(got, dtype=np.float32), want)
    assert got[0] == -1.0 and got[4] == 1.0


def test_image_validity(spark):
    good = [[0] * 28 for _ in range(28)]
    short = [[0] * 28 for _ in range(27)]
    wide = [[0] * 28 for _ in range(27)] + [[0] * 29]
    bad_value = [[0] * 28 for _ in range(27)] + [[0] * 27 + [256]]
    null_value = [[0] * 28 for _ in range(27)] + [[0] * 27 + [None]]
    null_row = [[0] * 28 for _ in range(27)] + [None]
    rows = [(good,), (short,), (wide,), (bad_value,), (null_value,), (null_row,), (None,), ([],)]
    got = one(spark, images.is_valid_image(F.col("i")), rows, "i array<array<int>>")
    assert got == [True, False, False, False, False, False, False, False]
