"""Spoken forms of written numbers, letters, dates, money and measures as Spark column expressions.

Everything here is built from Spark's built-in functions (``transform``, ``element_at``,
``regexp_*``), so the rules run inside the JVM on whole columns. A rule returns NULL when the
text does not have the shape it handles, so rules can be chained with ``coalesce``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number words 0-19, tens 20-90 and the short-scale group names.
ONES = ["zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine", "ten", "eleven", "twelve",
        "thirteen", "fourteen", "fifteen", "sixteen", "seventeen", "eighteen", "nineteen"]
TENS = ["", "", "twenty", "thirty", "forty", "fifty", "sixty", "seventy", "eighty", "ninety"]
SCALES = ["", "thousand", "million", "billion", "trillion", "quadrillion", "quintillion", "sextillion", "septillion", "octillion",
          "nonillion", "decillion"]
# Ordinal forms of the number words whose ordinal is irregular.
IRREGULAR_ORDINALS = {"one": "first", "two": "second", "three": "third", "five": "fifth", "eight": "eighth",
                      "nine": "ninth", "twelve": "twelfth"}
# Words of 0 to 99 and their ordinals.
TWO_DIGITS = [ONES[n] if n < 20 else " ".join([TENS[n // 10], *([ONES[n % 10]] if n % 10 else [])]) for n in range(100)]
ORDINALS = [" ".join([*head, IRREGULAR_ORDINALS.get(last, last.removesuffix("y") + ("ieth" if last.endswith("y") else "th"))])
            for *head, last in (words.split() for words in TWO_DIGITS)]
MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November", "December"]
# Unit abbreviations and their spoken plural.
UNITS = {"km": "kilometers", "m": "meters", "cm": "centimeters", "mm": "millimeters", "kg": "kilograms",
         "g": "grams", "mg": "milligrams", "lb": "pounds", "lbs": "pounds", "mi": "miles", "ft": "feet",
         "in": "inches", "mph": "miles per hour", "km/h": "kilometers per hour", "%": "percent",
         "ha": "hectares", "sq mi": "square miles", "km2": "square kilometers", "MB": "megabytes",
         "GB": "gigabytes", "kHz": "kilohertz", "MHz": "megahertz", "s": "seconds", "h": "hours"}
# Plurals whose singular is not made by dropping the 's'.
IRREGULAR_SINGULARS = {"inches": "inch", "feet": "foot", "pence": "penny"}
# Currency symbols, their spoken names and those of their hundredths (plural).
CURRENCIES = {"$": "dollars", "US$": "dollars", "£": "pounds", "€": "euros"}
HUNDREDTHS = {"$": "cents", "US$": "cents", "£": "pence", "€": "cents"}
# Superscript and subscript digits folded to plain digits.
SUPER_SUB_DIGITS = ("⁰¹²³⁴⁵⁶⁷⁸⁹₀₁₂₃₄₅₆₇₈₉", "01234567890123456789")
# Longer integers are read digit by digit.
MOST_DIGITS = 3 * len(SCALES)


def _words(words: list[str]) -> Column:
    return F.array(*[F.lit(w) for w in words])


def _word(words: list[str], i: Column) -> Column:
    return F.element_at(_words(words), (i + 1).cast("int"))


def below_thousand(n: Column) -> Column:
    """Words of 1..999 (NULL for 0): 'three hundred forty two'."""
    h = F.floor(n / 100)
    r = n % 100
    return F.when(n > 0, F.concat_ws(
        " ",
        F.when(h > 0, F.concat(_word(ONES, h), F.lit(" hundred"))),
        F.when((r > 0) & (r < 20), _word(ONES, r)),
        F.when(r >= 20, _word(TENS, F.floor(r / 10))),
        F.when((r >= 20) & (r % 10 > 0), _word(ONES, r % 10)),
    ))


def integer_words(digits: Column) -> Column:
    """Words of a string of up to 36 digits, without 'and' or hyphens; '0' is 'zero'."""
    d = F.regexp_replace(digits, "^0+(?=.)", "")
    groups = F.ceil(F.length(d) / 3).cast("int")
    padded = F.lpad(d, groups * 3, "0")
    parts = F.transform(
        F.sequence(F.lit(0), groups - 1),
        lambda i: F.when(
            F.substring(padded, i * 3 + 1, 3).cast("int") > 0,
            F.concat_ws(" ", below_thousand(F.substring(padded, i * 3 + 1, 3).cast("int")),
                        F.when(groups - 1 - i > 0, _word(SCALES, groups - 1 - i)))))
    words = F.array_join(parts, " ")
    return F.when(d == "0", F.lit("zero")).otherwise(words)


def cardinal(text: Column) -> Column:
    """'-1,234' -> 'minus one thousand two hundred thirty four'; NULL unless an integer."""
    s = F.regexp_replace(text, ",", "")
    ok = s.rlike(r"^-?[0-9]+$")
    plain = F.regexp_replace(s, "^-", "")
    words = F.when(F.length(plain) > MOST_DIGITS, digit_by_digit(plain)).otherwise(integer_words(plain))
    return F.when(ok, F.when(s.startswith("-"), F.concat(F.lit("minus "), words)).otherwise(words))


def digit_by_digit(text: Column, other: str | None = None) -> Column:
    """One word per digit ('o' is not used: 0 is 'zero'); other characters become ``other`` or vanish."""
    chars = F.filter(F.split(text, ""), lambda c: c != "")
    spoken = F.transform(chars, lambda c: F.when(c.rlike("^[0-9]$"), _word(ONES, c.cast("int")))
                         .otherwise(F.lit(other) if other is not None else F.lit(None)))
    return F.array_join(spoken, " ")


def digits(text: Column) -> Column:
    return F.when(text.rlike("^[0-9]+$"), digit_by_digit(text))


def letters(text: Column) -> Column:
    """'ABC' or 'A.B.C.' -> 'a b c'; NULL when there are no letters."""
    only = F.lower(F.regexp_replace(text, r"[^\p{L}]", ""))
    return F.when(F.length(only) > 0, F.array_join(F.filter(F.split(only, ""), lambda c: c != ""), " "))


def ordinal_of_words(words: Column) -> Column:
    """Turn the last number word into its ordinal: 'twenty one' -> 'twenty first'."""
    last = F.regexp_extract(words, r"(\S+)$", 1)
    head = F.regexp_replace(words, r"\S+$", "")
    irregular = F.create_map(*[x for k, v in IRREGULAR_ORDINALS.items() for x in (F.lit(k), F.lit(v))])
    ordinal_last = F.coalesce(
        F.element_at(irregular, last),
        F.when(last.endswith("y"), F.concat(F.regexp_replace(last, "y$", "ie"), F.lit("th"))),
        F.concat(last, F.lit("th")))
    return F.concat(head, ordinal_last)


def ordinal(text: Column) -> Column:
    """'21st' / '3rd' / '10th' -> ordinal words; NULL otherwise."""
    num = F.regexp_extract(text, r"^([0-9,]+)(st|nd|rd|th)?\.?$", 1)
    return F.when(num != "", ordinal_of_words(cardinal(num)))


def year(text: Column) -> Column:
    """Years 1000 to 2999 read in pairs: 1968 -> 'nineteen sixty eight', 2005 -> 'twenty o five', 1900 -> 'nineteen hundred'."""
    century, rest = F.substring(text, 1, 2).try_cast("int"), F.substring(text, 3, 2).try_cast("int")
    return F.when(text.rlike("^[12][0-9]{3}$"), F.concat_ws(
        " ", _word(TWO_DIGITS, century),
        F.when(rest == 0, "hundred").when(rest < 10, F.concat(F.lit("o "), _word(TWO_DIGITS, rest))).otherwise(_word(TWO_DIGITS, rest))))


def decade(text: Column) -> Column:
    """'1990s' -> 'nineteen nineties', '1900s' -> 'nineteen hundreds'."""
    spoken = year(F.regexp_extract(text, "^([12][0-9]{2}0)s$", 1))
    return F.regexp_replace(F.concat(spoken, F.lit("s")), "ys$", "ies")


def written_date(text: Column) -> Column:
    """'September 14, 1968' -> 'september fourteenth nineteen sixty eight'."""
    shape = rf"^({'|'.join(MONTHS)}) (0?[1-9]|[12][0-9]|3[01]), ([12][0-9]{{3}})$"
    day = F.regexp_extract(text, shape, 2).try_cast("int")
    return F.when(text.rlike(shape), F.concat_ws(
        " ", F.lower(F.regexp_extract(text, shape, 1)), _word(ORDINALS, day), year(F.regexp_extract(text, shape, 3))))


def clock_time(text: Column) -> Column:
    """'3:30' -> 'three thirty', '3:05' -> 'three o five', '3:00' -> 'three'."""
    shape = "^([01]?[0-9]|2[0-3]):([0-5][0-9])$"
    hour, minute = (F.regexp_extract(text, shape, i).try_cast("int") for i in (1, 2))
    return F.when(text.rlike(shape), F.concat_ws(
        " ", _word(TWO_DIGITS, hour), F.when((minute > 0) & (minute < 10), "o"), F.when(minute > 0, _word(TWO_DIGITS, minute))))


def street_address(text: Column) -> Column:
    """'1049 Bekain St' -> 'one zero four nine bekain street'."""
    shape = r"^([0-9]+) (\S+) St$"
    return F.when(text.rlike(shape), F.concat_ws(
        " ", digit_by_digit(F.regexp_extract(text, shape, 1)), F.lower(F.regexp_extract(text, shape, 2)), F.lit("street")))


def roman_ordinal(text: Column) -> Column:
    """'XIV' -> 'the fourteenth', 'XIVth' -> 'fourteenth'; numerals up to 3999 in their usual form."""
    shape = "^(?=[MDCLXVI])(M{0,3})(CM|CD|D?C{0,3})(XC|XL|L?X{0,3})(IX|IV|V?I{0,3})(th)?$"

    def digit(group: int, one: str, five: str, ten: str) -> Column:
        """Value of a group of numerals: its place in the list of all nine, 0 if it is empty."""
        forms = [one, one * 2, one * 3, one + five, five, five + one, five + one * 2, five + one * 3, one + ten]
        return F.array_position(_words(forms), F.regexp_extract(text, shape, group))

    thousands, hundreds = F.length(F.regexp_extract(text, shape, 1)), digit(2, "C", "D", "M")
    rest = 10 * digit(3, "X", "L", "C") + digit(4, "I", "V", "X")
    number = F.concat_ws(
        " ", F.when(thousands > 0, F.concat(_word(TWO_DIGITS, thousands), F.lit(" thousand"))),
        F.when(hundreds > 0, F.concat(_word(TWO_DIGITS, hundreds), F.lit(" hundred"))), F.when(rest > 0, _word(ORDINALS, rest)))
    return F.when(text.rlike(shape), F.concat(
        F.when(text.endswith("th"), "").otherwise("the "), number, F.when(rest == 0, "th").otherwise("")))


def decimal(text: Column) -> Column:
    """'3.14' -> 'three point one four'; '.5' -> 'point five'."""
    m = r"^(-?[0-9,]*)\.([0-9]+)$"
    whole = F.regexp_extract(text, m, 1)
    frac = F.regexp_extract(text, m, 2)
    return F.when(text.rlike(m), F.concat_ws(" ", F.when((whole != "") & (whole != "-"), cardinal(whole)),
                                            F.lit("point"), digit_by_digit(frac)))


def money(text: Column) -> Column:
    """'$5' -> 'five dollars', '$1' -> 'one dollar', '£3.50' -> 'three pounds fifty pence'."""
    sym = "|".join(_escape(s) for s in sorted(CURRENCIES, key=len, reverse=True))
    m = rf"^({sym})([0-9,]+)(\.([0-9]{{1,2}}))?\s*(million|billion)?$"
    names, hundredths = (F.create_map(*[F.lit(x) for pair in table.items() for x in pair]) for table in (CURRENCIES, HUNDREDTHS))
    symbol = F.regexp_extract(text, m, 1)
    whole = F.regexp_extract(text, m, 2)
    cents = F.regexp_extract(text, m, 4)
    scale = F.regexp_extract(text, m, 5)
    cents_words = F.when(cents != "", cardinal(F.rpad(cents, 2, "0")))
    return F.when(text.rlike(m), F.concat_ws(
        " ", cardinal(whole),
        F.when(scale != "", scale),
        _counted(F.element_at(names, symbol), (whole == "1") & (scale == "")),
        F.when(cents_words.isNotNull() & (cents_words != "zero"),
               F.concat_ws(" ", cents_words, _counted(F.element_at(hundredths, symbol), cents_words == "one")))))


def _counted(plural: Column, single: Column) -> Column:
    """A spoken plural, or its singular where ``single`` holds: 'miles per hour' -> 'mile per hour'."""
    irregular = F.create_map(*[F.lit(x) for pair in IRREGULAR_SINGULARS.items() for x in pair])
    return F.when(single, F.coalesce(F.element_at(irregular, plural), F.regexp_replace(plural, "s( per .*)?$", "$1"))).otherwise(plural)


def _escape(s: str) -> str:
    return "".join("\\" + c if c in r"\^$.|?*+()[]{}" else c for c in s)


def measure(text: Column) -> Column:
    """'5 kg' / '2.5km' / '30%' -> number words and the unit's spoken plural."""
    units = "|".join(_escape(u) for u in sorted(UNITS, key=len, reverse=True))
    m = rf"^(-?[0-9,]*\.?[0-9]+)\s*({units})$"
    umap = F.create_map(*[x for k, v in UNITS.items() for x in (F.lit(k), F.lit(v))])
    num = F.regexp_extract(text, m, 1)
    unit = F.regexp_extract(text, m, 2)
    return F.when(text.rlike(m), F.concat_ws(
        " ", F.coalesce(cardinal(num), decimal(num)), _counted(F.element_at(umap, unit), num.isin("1", "-1"))))


def fraction(text: Column) -> Column:
    """'3/4' -> 'three fourths', '1/2' -> 'one half'."""
    m = r"^([0-9]+)/([0-9]+)$"
    num = F.regexp_extract(text, m, 1)
    den = F.regexp_extract(text, m, 2)
    den_words = F.when(den == "2", F.lit("half")).when(den == "4", F.lit("quarter")).otherwise(ordinal_of_words(cardinal(den)))
    plural = F.when(num != "1", F.concat(den_words, F.lit("s"))).otherwise(den_words)
    return F.when(text.rlike(m), F.concat_ws(" ", cardinal(num), F.regexp_replace(plural, "fs$", "ves")))


def telephone(text: Column) -> Column:
    """Digit by digit; every other character is a 'sil' pause."""
    return F.when(text.rlike(r"^[0-9()\-\s+.]+$") & text.rlike("[0-9]"),
                  F.regexp_replace(digit_by_digit(F.regexp_replace(text, r"\s+", "-"), "sil"), "(sil )+sil", "sil"))


def electronic(text: Column) -> Column:
    """Spaced lower-case characters with named punctuation: 'a.b/c' -> 'a dot b slash c'."""
    names = {".": "dot", ":": "colon", "/": "slash", "-": "dash", "#": "hash tag", "_": "underscore", "@": "at"}
    nmap = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
    chars = F.filter(F.split(F.lower(text), ""), lambda c: c != "")
    spoken = F.transform(chars, lambda c: F.coalesce(F.element_at(nmap, c),
                                                     F.when(c.rlike("^[0-9]$"), _word(ONES, c.cast("int"))), c))
    return F.when(F.length(text) > 0, F.array_join(spoken, " "))


def fold_small_digits(text: Column) -> Column:
    """Superscript and subscript digits become plain digits."""
    return F.translate(text, SUPER_SUB_DIGITS[0], SUPER_SUB_DIGITS[1])


def by_class(cls: Column, text: Column) -> Column:
    """The class's rule applied to the written form; NULL when the rule does not apply."""
    return (F.when(cls == "CARDINAL", cardinal(text))
            .when(cls == "DIGIT", digits(text))
            .when(cls == "LETTERS", letters(text))
            .when(cls == "ORDINAL", F.coalesce(ordinal(text), roman_ordinal(text)))
            .when(cls == "DATE", F.coalesce(year(text), written_date(text), decade(text), cardinal(text)))
            .when(cls == "TIME", clock_time(text))
            .when(cls == "DECIMAL", decimal(text))
            .when(cls == "MONEY", money(text))
            .when(cls == "MEASURE", measure(text))
            .when(cls == "FRACTION", fraction(text))
            .when(cls == "ADDRESS", F.coalesce(street_address(text), telephone(text)))
            .when(cls == "TELEPHONE", telephone(text))
            .when(cls == "ELECTRONIC", electronic(text)))


def by_pattern(text: Column) -> Column:
    """Without classes: units, dollars, decimals, comma numbers and integers up to 1000."""
    t = fold_small_digits(text)
    plain_int = t.rlike("^[0-9]+$")
    small = plain_int & (F.length(t) <= 4) & (t.cast("long") <= 1000)
    return F.coalesce(
        decade(t),
        measure(t),
        F.when(t.startswith("$"), money(t)),
        decimal(t),
        F.when(t.rlike(r"^-?[0-9]{1,3}(,[0-9]{3})+$"), cardinal(t)),
        F.when(small, cardinal(t)),
        F.when(t != text, t))
