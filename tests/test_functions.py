"""Column functions against plain-Python statements of the same rules, over
batches of random and hand-picked inputs evaluated in one Spark job each."""

import datetime
import random
import re
import unicodedata
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from pyspark.sql import functions as F

from registro.functions.cnpj import expected_check_digits
from registro.functions.dates import is_real_day, to_day
from registro.functions.money import parse_money
from registro.functions.text import fold_accents, normalise, normalise_literal, zero_pad

SPACES = " \t "


def py_money(text):
    if text is None:
        return None
    s = text.replace(",", ".").strip(SPACES)
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", s):
        return None
    try:
        v = Decimal(s).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return None if abs(v) >= Decimal(10) ** 14 else v


def test_parse_money_against_python(spark):
    rng = random.Random(3)
    alphabet = "0123456789,.-+ N/Dx "
    # Amounts made up for the test, as the register writes them and deliberately broken.
    values = ["1500,00", "1.000,00", "N/D", "", " 150,00", "12,345", "12,355", "-0,005", "+5", ".5", "5.", ",",
              "99999999999999,99", "99999999999999,995", "100000000000000", "1e3", "  7,1 ", None]
    values += ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 9))) for _ in range(3000)]
    values += [f"{rng.randint(0, 10**15)},{rng.randint(0, 999):0{rng.randint(1, 3)}d}" for _ in range(2000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    got = {r.i: r.m for r in df.select("i", parse_money(F.col("t")).alias("m")).collect()}
    bad = [(v, got[i], py_money(v)) for i, v in enumerate(values) if got[i] != py_money(v)]
    assert not bad, bad[:10]


def test_real_day_against_calendar(spark):
    rng = random.Random(5)
    values = [0, 20100132, 20200229, 20210229, 19000229, 20000229, 99991231, 10000101, 9991231, -20200101, None]
    values += [rng.randint(0, 99_999_999) for _ in range(3000)]
    values += [rng.randint(1900, 2100) * 10000 + rng.randint(0, 13) * 100 + rng.randint(0, 32) for _ in range(3000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, d bigint")
    rows = df.select("i", is_real_day(F.col("d")).alias("ok"), to_day(F.col("d")).alias("day")).collect()

    def py_day(v):
        if v is None or not 10000101 <= v <= 99991231:
            return None
        try:
            return datetime.date(v // 10000, v // 100 % 100, v % 100)
        except ValueError:
            return None

    for r in rows:
        want = py_day(values[r.i])
        assert bool(r.ok) == (want is not None), values[r.i]
        assert r.day == want


def py_check_digits(root, order):
    if not (0 <= root <= 99_999_999 and 0 <= order <= 9_999):
        return None
    digits = [int(c) for c in f"{root:08d}{order:04d}"]

    def dv(ds, weights):
        r = sum(d * w for d, w in zip(ds, weights)) % 11
        return 0 if r < 2 else 11 - r

    d1 = dv(digits, [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2])
    d2 = dv(digits + [d1], [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2])
    return 10 * d1 + d2


def test_check_digits_against_python(spark):
    rng = random.Random(7)
    pairs = [(11222333, 1), (0, 0), (99999999, 9999), (100000000, 1), (1, 10000), (-1, 1)]
    pairs += [(rng.randint(0, 99_999_999), rng.randint(0, 9_999)) for _ in range(3000)]
    df = spark.createDataFrame(pairs, "b bigint, o bigint")
    for r in df.select("b", "o", expected_check_digits(F.col("b"), F.col("o")).alias("dv")).collect():
        assert r.dv == py_check_digits(r.b, r.o), (r.b, r.o)
    assert py_check_digits(11222333, 1) == 81  # 11.222.333/0001-81


def test_text_folding_against_unicodedata(spark):
    rng = random.Random(11)
    letters = "aeiouçãõáéíóúâêôàüñAEIOUÇÃÕÁÉÍÓÚÂÊÔÀÜÑ bcdfXYZ \t-"
    values = ["Fabricação", "FÁBRICA", "Educaçao  Superior", "é", " Comércio e  Serviços "]
    values += ["".join(rng.choice(letters) for _ in range(rng.randint(0, 20))) for _ in range(2000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    rows = df.select("i", fold_accents(F.col("t")).alias("f"), normalise(F.col("t")).alias("n")).collect()
    for r in rows:
        v = values[r.i]
        folded = "".join(c for c in unicodedata.normalize("NFD", v) if not unicodedata.combining(c))
        assert unicodedata.normalize("NFC", r.f) == unicodedata.normalize("NFC", folded), v
        assert r.n == normalise_literal(v), v


def test_zero_pad_never_cuts(spark):
    df = spark.createDataFrame([(5,), (123456789,), (None,)], "v bigint")
    assert [r[0] for r in df.select(zero_pad(F.col("v"), 8)).collect()] == ["00000005", "123456789", None]


def test_means_round_once(spark):
    from decimal import Decimal

    from registro.functions.money import exact_mean_of

    rows = [("199.99", 40_000, "0.00"), ("-199.99", 40_000, "0.00"), ("0.01", 2, "0.01"), ("-0.01", 2, "-0.01"), ("10.00", 3, "3.33"), ("5.00", 0, None), (None, 3, None)]
    df = spark.createDataFrame([(t and Decimal(t), n) for t, n, _ in rows], "t decimal(38,2), n long")
    assert [x[0] for x in df.select(exact_mean_of(F.col("t"), F.col("n"))).collect()] == [m and Decimal(m) for *_, m in rows]
