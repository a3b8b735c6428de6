"""Column expressions that parse raw text fields and transform targets.

Everything here is a native Spark expression, so it stays inside whole-stage code generation
and runs wherever the column lives; nothing collects or loops per row in Python.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureforge.functions.columns import col_

# Text that stands for "no value" in hand-kept tables: empty, a lone dash, or a spreadsheet error.
PLACEHOLDER_PATTERN = r"^(|-|#!.*)$"


def parse_numeric(c: str | Column, kind: str = "plain") -> Column:
    """A double from a formatted text field; NULL for placeholders and unparsable text.

    ``kind``: ``plain`` (surrounding spaces only), ``thousands`` (``12,345``), ``percent``
    (``23%`` -> 0.23) or ``ratio`` (``46 : 54`` -> 46/54; an empty ratio reads as 0:1, i.e. 0).
    """
    s = F.trim(col_(c).cast("string"))
    if kind == "ratio":
        a = F.trim(F.split_part(s, F.lit(":"), F.lit(1))).try_cast("double")
        b = F.trim(F.split_part(s, F.lit(":"), F.lit(2))).try_cast("double")
        return F.when(s == "", F.lit(0.0)).when(s.rlike(r"^[^:]+:[^:]+$"), F.try_divide(a, b))
    if kind == "thousands":
        v = F.regexp_replace(s, ",", "")
    elif kind == "percent":
        v = F.regexp_replace(s, "%", "")
    elif kind == "plain":
        v = s
    else:
        raise ValueError(f"unknown numeric format {kind!r}")
    num = F.trim(v).try_cast("double")
    if kind == "percent":
        num = num / 100.0
    return F.when(~s.rlike(PLACEHOLDER_PATTERN), num)


CODE_ABSENT = 9999


def parse_code(c: str | Column) -> tuple[Column, Column, Column]:
    """(letters, number, count) of a space-separated code list such as ``C23 C25``.

    Letters and number come from the first code when it starts with letters followed by
    digits; otherwise letters are '' and the number is 9999. Count is the number of codes,
    9999 when the field is NULL.
    """
    s = col_(c).cast("string")
    first = F.split_part(s, F.lit(" "), F.lit(1))
    pattern = r"^([A-Za-z]+)([0-9]+)"
    hit = first.rlike(pattern)
    letters = F.when(hit, F.regexp_extract(first, pattern, 1)).otherwise(F.lit(""))
    number = F.when(hit, F.regexp_extract(first, pattern, 2).try_cast("int")).otherwise(F.lit(CODE_ABSENT))
    count = F.when(s.isNull(), F.lit(CODE_ABSENT)).otherwise(F.size(F.split(s, " ")))
    return letters, number, count


def parse_name(c: str | Column, titles: Mapping[str, str], default: str = "Other") -> tuple[Column, Column]:
    """(surname, title) of a ``Surname, Title. Given`` name.

    Dots are removed and the name split on single spaces; the surname is the first piece with
    commas stripped from both ends. The title is the canonical value of the first key of
    ``titles`` (in its order) that equals one of the pieces, else ``default``.
    """
    pieces = F.split(F.regexp_replace(col_(c).cast("string"), r"\.", ""), " ")
    surname = F.regexp_replace(F.get(pieces, 0), r"^,+|,+$", "")
    title = F.coalesce(*[F.when(F.array_contains(pieces, k), F.lit(v)) for k, v in titles.items()],
                       F.lit(default))
    return surname, title


def recode(c: str | Column, mapping: Mapping, default=None) -> Column:
    """Map values through a literal table (flags, ordinal scores, coarser labels); others -> default."""
    if not mapping:
        return F.lit(default)
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    looked_up = F.try_element_at(F.create_map(*pairs), col_(c))
    return looked_up if default is None else F.coalesce(looked_up, F.lit(default))


def within_age(df: DataFrame, ts: str, as_of: str, days: int = 730) -> DataFrame:
    """Rows at most ``days`` days older than the explicit date ``as_of`` (YYYY-MM-DD)."""
    return df.filter(F.datediff(F.lit(as_of).cast("date"), F.col(ts).cast("date")) <= days)


def month_key(ts: str | Column) -> Column:
    """year * 100 + month."""
    t = col_(ts)
    return F.year(t) * 100 + F.month(t)


def week_key(ts: str | Column) -> Column:
    """Calendar year * 100 + ISO week: the early-January days of ISO week 52/53 keep the new year."""
    t = col_(ts)
    return F.year(t) * 100 + F.weekofyear(t)


# Shift and scale of the affine target transform.
AFFINE_SCALE = 0.95
AFFINE_SHIFT = 10.0


def transform_target(c: str | Column, kind: str, lam: float = 0.0) -> Column:
    """Forward target transform: log, log1p, sqrt, square, boxcox (fixed lambda) or affine."""
    y = col_(c).cast("double")
    if kind == "log":
        return F.log(y)
    if kind == "log1p":
        return F.log1p(y)
    if kind == "sqrt":
        return F.sqrt(y)
    if kind == "square":
        return y * y
    if kind == "boxcox":
        return F.log(y) if lam == 0 else (F.pow(y, lam) - 1.0) / lam
    if kind == "affine":
        return AFFINE_SCALE * y + AFFINE_SHIFT
    raise ValueError(f"unknown target transform {kind!r}")


def inverse_target(c: str | Column, kind: str, lam: float = 0.0) -> Column:
    """Inverse of :func:`transform_target`, applied to predictions."""
    p = col_(c).cast("double")
    if kind == "log":
        return F.exp(p)
    if kind == "log1p":
        return F.expm1(p)
    if kind == "sqrt":
        return p * p
    if kind == "square":
        return F.sqrt(p)
    if kind == "boxcox":
        return F.exp(p) if lam == 0 else F.pow(p * lam + 1.0, 1.0 / lam)
    if kind == "affine":
        return (p - AFFINE_SHIFT) / AFFINE_SCALE
    raise ValueError(f"unknown target transform {kind!r}")


def residual_target(y: str | Column, size: str | Column, base: float) -> Column:
    """Label as a per-unit residual: y / size - base (NULL when size is 0 or NULL)."""
    return F.try_divide(col_(y).cast("double"), col_(size).cast("double")) - F.lit(base)


def inverse_residual(p: str | Column, size: str | Column, base: float) -> Column:
    """Prediction back on the original scale: (p + base) * size."""
    return (col_(p) + F.lit(base)) * col_(size)



def composite_key(cols: list[str | Column], sep: str = "_", digits: int | None = None) -> Column:
    """Values joined by ``sep`` into one key; numbers first rounded half-even to ``digits`` if given.

    NULL parts are skipped, as ``concat_ws`` does.
    """
    parts = [F.bround(col_(c), digits) if digits is not None else col_(c) for c in cols]
    return F.concat_ws(sep, *[p.cast("string") for p in parts])


def delimited_list(c: str | Column, sep: str = ",") -> Column:
    """Delimited text as an array of trimmed, non-empty pieces; an empty array for NULL or blank."""
    pieces = F.transform(F.split(F.coalesce(col_(c).cast("string"), F.lit("")), sep, -1), lambda p: F.trim(p))
    return F.filter(pieces, lambda p: p != "")


def calendar_features(ts: str | Column) -> dict[str, Column]:
    """Year, month, day, hour, ISO week, weekday (Monday = 0), weekday name and quarter label (YYYYQn)."""
    t = col_(ts)
    return {
        "year": F.year(t), "month": F.month(t), "day": F.dayofmonth(t), "hour": F.hour(t),
        "iso_week": F.weekofyear(t), "weekday": F.weekday(t), "weekday_name": F.date_format(t, "EEEE"),
        "quarter": F.concat(F.year(t).cast("string"), F.lit("Q"), F.quarter(t).cast("string")),
    }
